"""Source tables stored as ``<name>.parquet`` in one folder."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.conform import conform_to_schema
from furrow.operators.rows import filter_created_after
from furrow.schemas import SOURCE_TABLES, to_ddl
from furrow.session import configure_session
from furrow.sources import hadoop

# Below this compressed input size per core, Parquet files have too few splits to use every core.
SPREAD_BYTES_PER_CORE = 16 << 20


class Tables(Protocol):
    """Source tables indexed by name: a `Folder` or a dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table with the given name."""


class Source(Protocol):
    """A source of operational farm records: a `Folder` or a `Database`."""

    def extract(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a table, or its rows created after a timestamp, conformed to its declared schema."""


class Folder:
    """The source tables in one folder, each a Parquet file or a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
            self.location(name)
        )

    def extract(self, name: str, after: datetime | None = None) -> DataFrame:
        """Read a table with its stored schema and conform it, raising on incompatible data."""
        df = conform_to_schema(
            self.spark.read.parquet(self.location(name)), SOURCE_TABLES[name]
        )
        return filter_created_after(df, after) if after else df

    def spread(self, name: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it across all cores if small.

        Large tables already have enough splits and are not shuffled.
        """
        cores = self.spark.sparkContext.defaultParallelism
        summary = hadoop.get_content_summary(self.spark, self.location(name))
        is_small = (
            summary.files < cores and summary.bytes < cores * SPREAD_BYTES_PER_CORE
        )
        return self[name].repartition(cores) if is_small else self[name]
