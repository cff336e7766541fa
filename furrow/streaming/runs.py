"""File stream sources and the base class for jobs that stream into stored tables.

Payloads can arrive arbitrarily late, so these streams avoid watermarks, which would drop them.
Unbounded state is kept in time-partitioned output tables instead of the state store.
"""

import inspect
import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.schemas import SOURCE_TABLES, Schema, to_ddl
from furrow.session import run_concurrently, configure_session, new_work_path
from furrow.sources import hadoop
from furrow.sources.folder import Folder
from furrow.sources.stored import TimePartitioning, StoredTable

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the source table's declared schema."""
    reader = configure_session(spark).readStream.schema(to_ddl(SOURCE_TABLES[table]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay(tables: Folder, table: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table as a stream of micro-batches.

    A table with at least ``batches`` files is streamed in place. Otherwise it is first
    repartitioned into new files, without preserving row order.
    """
    spark = tables.spark
    folder = tables.location(table)
    num_files = hadoop.get_content_summary(spark, folder).files
    if num_files < batches:
        folder = new_work_path(spark, f"{table}-arrivals")
        num_files = batches * spark.sparkContext.defaultParallelism
        tables[table].repartition(num_files).write.parquet(folder)
    return read_stream(spark, folder, table, math.ceil(num_files / batches))


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job with a dedicated folder for its output tables and checkpoint.

    Restarting the job with the same folder resumes from the checkpoint.

    Attributes:
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the job
            processes all available data and then stops.
    """

    # Source tables passed to `start`: streaming inputs first, then static inputs.
    STREAMS: ClassVar[tuple[str, ...]] = ()
    STATIC: ClassVar[tuple[str, ...]] = ()

    spark: SparkSession
    folder: str
    interval: str | None = None

    @classmethod
    def rebuilt_from(cls, tables: Folder) -> Self:
        """Backfill a job in a new work folder from a `replay` of stored tables, and return it."""
        job = cls(tables.spark, new_work_path(tables.spark, "stream"))
        streams = run_concurrently(tables.spark, partial(replay, tables), cls.STREAMS)
        job.start(*streams, *(tables[name] for name in cls.STATIC)).awaitTermination()
        return job

    def follow(self, tables: Folder) -> StreamingQuery:
        """Start the job on existing and newly arriving files in the source table folders."""
        streams = [
            read_stream(self.spark, tables.location(name), name)
            for name in self.STREAMS
        ]
        return self.start(*streams, *(tables[name] for name in self.STATIC))

    @abstractmethod
    def start(self, *inputs: DataFrame) -> StreamingQuery:
        """Start the job on any input streams that match the source table schemas."""

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return the tables exposed by the job's public methods, keyed by folder name."""
        tables = [
            method()
            for name, method in inspect.getmembers(self, inspect.ismethod)
            if not name.startswith("_")
            and get_type_hints(method).get("return") is StoredTable
        ]
        return {table.path.removeprefix(f"{self.folder}/"): table for table in tables}

    def _table(
        self, name: str, schema: Schema, partitioning: TimePartitioning | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partitioning)

    def _start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch`` with a label that is stable across retries.

        The label acts as an idempotency key, so appends are not duplicated after a restart.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()
