"""Corpus table access, plus Spark settings and helpers for processing full documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import session
from furrow.sources.folder import Folder

# Intermediate arrays use about twenty times the memory of the input text batch.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Corpus(Folder):
    """A folder of corpus tables, each read with all of its stored columns."""

    def __getitem__(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(self.location(name))


def configure_batch_size(spark: SparkSession) -> SparkSession:
    """Limit the byte size of Arrow batches sent to Python workers. Operators call this themselves."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return session.configure_session(spark)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays in an Arrow UDF and configure the batch size."""
    configure_batch_size(spark)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return df.withColumns({name: struct[name] for name in field_names})


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns packed by `pack_row`, adding or replacing the given ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it finishes within this context.

    Spark otherwise keeps them until garbage collection, so a multi-step job would need enough disk
    space for all of its steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of a column, or 0 if it has no non-null values."""
    return df.agg(F.sum(column)).first()[0] or 0
