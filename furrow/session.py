"""Session settings, shared scratch space and concurrent submission of Spark jobs."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.schemas import Schema, to_ddl
from furrow.sources import hadoop

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

SPARK_CONF = {
    # A JSON object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_JOBS = 8


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required Spark settings. Sources and zones call this automatically."""
    for key, value in SPARK_CONF.items():
        spark.conf.set(key, value)
    return spark


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, where every executor can reach it."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit."""
    folder = new_work_path(spark, purpose)
    filesystem, path = hadoop.resolve(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_work_path(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(hadoop.escape(folder))


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str, latest_only: bool = False
) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results as tables deleted on exit.

    With ``latest_only``, each table is deleted as soon as the next one is written.
    """
    with ExitStack() as stack:

        def materialize_step(rows: DataFrame) -> DataFrame:
            with stack.pop_all() if latest_only else nullcontext():
                folder = stack.enter_context(scratch_folder(spark, purpose))
                return materialize(rows, f"{folder}/rows")

        yield materialize_step


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent job per item concurrently, raising errors only after all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as a job report, without a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row)) for row in rows], default=lambda dt: dt.isoformat()
    )
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
