"""Extract farm records from the operational system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from furrow.session import new_work_path
from furrow.sources.database import Database
from furrow.sources.delimited import read_delimited, write_delimited
from furrow.sources.folder import Folder
from furrow.zones import EXPLORATION_SCHEMAS


def source_task_extract(
    spark: SparkSession,
    data_dir: str | None = None,
    after: datetime = datetime(2024, 9, 30, 22),
    database: Database | None = None,
) -> DataFrame:
    """Extract tasks created strictly after ``after`` from ``database`` if set, else ``data_dir``.

    The read is partitioned by key range or by file, and the filter is pushed down to the source. A
    missing column or a value that does not fit its declared type fails the job.
    """
    source = database or Folder(spark, data_dir)
    return source.extract("field_tasks", after)


def fields_file_extract(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Export ``farm_fields`` as delimited text and read it back with its declared schema.

    Columns are written in reverse order, so consumers must resolve them by header name.
    """
    fields = Folder(spark, data_dir)["farm_fields"]
    folder = export_folder or new_work_path(spark, "field-export")
    write_delimited(fields.select(*reversed(fields.columns)), folder)
    return read_delimited(spark, folder, EXPLORATION_SCHEMAS["farm_fields"])
