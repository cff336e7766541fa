"""Parquet tables with atomic writes.

Spark's ``overwrite`` mode deletes the old rows before the new ones exist, and an ``append`` that
fails mid-commit leaves partial output. Each write therefore goes to its own numbered folder, and
readers only see committed folders, which contain Spark's ``_SUCCESS`` marker::

    hourly_meteo_data/00000001.append.<label>.<random>/period=2025-03-01/part-....parquet

An ``append`` adds to earlier writes, a ``replace`` supersedes them all, and a ``patch`` supersedes
only the partitions it contains. Appends may run concurrently; other modes require a single writer.
Files are never deleted, so previously read DataFrames stay valid.
`StoredTable.unused_folders` lists the folders that are safe to delete while no job is running.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Any, Literal, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from furrow.operators.conform import conform_to_schema
from furrow.schemas import Schema, to_ddl
from furrow.session import create_literal_df
from furrow.sources import hadoop

_WRITE_FOLDER_GLOB = "[0-9]" * 8 + ".*.*.*"

# Partition value for rows with a null time. Sorts before all other partitions.
_NULL_TIME_PARTITION = "0000-00-00"


class Table(Protocol):
    """Interface for load targets, implemented by `StoredTable` and `DatabaseTable`."""

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""

    def latest(self, column: str) -> Any:
        """Return the maximum value of a column, or None."""

    def append(self, df: DataFrame) -> int:
        """Append rows, matching columns by name, and return the number written."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""


class TimePartitioning(NamedTuple):
    """Partitioning by the day, month or year of a time column."""

    column: str
    unit: Literal["day", "month", "year"]

    def of_rows(self) -> Column:
        """Return each row's partition value: the start date of its period, as a string."""
        day = F.col(self.column).cast("date")
        period_start = day if self.unit == "day" else F.trunc(day, self.unit)
        return F.coalesce(period_start.cast("string"), F.lit(_NULL_TIME_PARTITION))

    def of(self, time: date) -> str:
        """Return the partition value for ``time``: the start date of its period, as a string."""
        month = 1 if self.unit == "year" else time.month
        return date(time.year, month, time.day if self.unit == "day" else 1).isoformat()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a declared schema, optionally partitioned by time."""

    spark: SparkSession
    path: str
    schema: Schema
    periods: TimePartitioning | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. A missing table yields an empty DataFrame."""
        folders_by_partition = self._live_folders()
        selected_partitions = folders_by_partition if partitions is None else partitions
        return self._scan(
            [
                folder
                for partition in selected_partitions
                for folder in folders_by_partition.get(partition, [])
            ]
        )

    def stored_periods(self) -> list[str]:
        """List the existing partitions by their start date strings."""
        return sorted(self._live_folders())

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partition containing ``start_date`` and all later partitions."""
        start_partition = self.periods.of(start_date)
        return self.read(
            [
                partition
                for partition in self.stored_periods()
                if partition >= start_partition
            ]
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The date range bounds their number."""
        return [
            row[0] for row in df.select(self.periods.of_rows()).distinct().collect()
        ]

    def latest(self, column: str) -> Any:
        """Return a column's maximum, or None. Scans only the latest partition when possible."""
        folder_groups = [
            folders for _, folders in sorted(self._live_folders().items(), reverse=True)
        ]
        if folder_groups and self.periods and self.periods.column != column:
            folder_groups = [
                [folder for folders in folder_groups for folder in folders]
            ]
        max_values = (
            self._scan(folders).agg(F.max(column)).first()[0]
            for folders in folder_groups
        )
        return next((value for value in max_values if value is not None), None)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append rows and return the number written. No-op if ``label`` is already committed."""
        return self._write(df, "append", label)

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None, label: str = ""
    ) -> int:
        """Overwrite the table, or only ``partitions``, which must cover every row of ``df``."""
        return self._write(
            df, "replace" if partitions is None else "patch", label, partitions or ()
        )

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._scan([]))

    def compact(self) -> int:
        """Compact many small writes into a single write of well-sized files."""
        if not self.periods:
            return self.replace(self.read().hint("rebalance"))
        df = self.read().withColumn("period", self.periods.of_rows())
        return self.replace(df.hint("rebalance", "period"))

    def unused_folders(self) -> list[str]:
        """List folders of uncommitted or fully superseded writes, which new readers never open."""
        retained_writes = {
            folder.split("/")[0]
            for group in self._live_folders().values()
            for folder in group
        }
        committed_writes = list(self._finished(self._all_writes()))
        # Retain the latest replace, which supersedes earlier writes even when empty, and the latest
        # labelled write, which tells a restarted stream that its batch is already committed.
        retained_writes.update(
            [
                write
                for write in committed_writes
                if _get_write_name_part(write, "kind") == "replace"
            ][-1:]
        )
        retained_writes.update(
            [
                write
                for write in committed_writes
                if _get_write_name_part(write, "label")
            ][-1:]
        )
        all_folders = hadoop.glob(self.spark, self.path, _WRITE_FOLDER_GLOB)
        return sorted(
            folder
            for folder in all_folders
            if folder.rsplit("/", 1)[1] not in retained_writes
        )

    def _all_writes(self) -> list[str]:
        folders = hadoop.glob(self.spark, self.path, _WRITE_FOLDER_GLOB)
        return sorted(folder.rsplit("/", 1)[1] for folder in folders)

    def _finished(self, writes: list[str]) -> dict[str, dict[str, str]]:
        """Return a partition-to-folder mapping for each committed write in ``writes``."""
        pattern = f"{{{','.join(map(hadoop.escape, writes))}}}/{{_SUCCESS,period=*}}"
        paths = hadoop.glob(self.spark, self.path, pattern) if writes else []
        entries = sorted(path.split("/")[-2:] for path in paths)
        committed_writes = {write: {} for write, name in entries if name == "_SUCCESS"}
        for write, name in entries:
            if write in committed_writes and not self.periods:
                committed_writes[write][""] = write
            elif write in committed_writes and name != "_SUCCESS":
                committed_writes[write][
                    name.removeprefix("period=")
                ] = f"{write}/{name}"
        return committed_writes

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each partition to its active folders, relative to the table path.

        Writes before the latest committed replace are not inspected.
        """
        remaining_writes, committed_writes = self._all_writes(), {}
        while remaining_writes and not any(
            _get_write_name_part(write, "kind") == "replace"
            for write in committed_writes
        ):
            replace_indices = (
                i
                for i, write in enumerate(remaining_writes)
                if _get_write_name_part(write, "kind") == "replace"
            )
            start = max(replace_indices, default=0)
            remaining_writes, committed_writes = (
                remaining_writes[:start],
                self._finished(remaining_writes[start:]) | committed_writes,
            )
        active_folders: dict[str, list[str]] = {}
        for write, folders in committed_writes.items():
            mode = _get_write_name_part(write, "kind")
            if mode == "replace":
                active_folders.clear()
            for partition, folder in folders.items():
                active_folders[partition] = (
                    [folder]
                    if mode == "patch"
                    else [*active_folders.get(partition, []), folder]
                )
        return active_folders

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema).filter(F.lit(False))
        reader = self.spark.read.schema(to_ddl(self.schema))
        reader = reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        return reader.parquet(
            *(hadoop.escape(f"{self.path}/{folder}") for folder in folders)
        )

    def _write(
        self, df: DataFrame, mode: str, label: str, partitions: Collection[str] = ()
    ) -> int:
        existing_writes = self._all_writes()
        if label and self._finished(
            [
                write
                for write in existing_writes
                if _get_write_name_part(write, "label") == label
            ]
        ):
            return 0
        sequence_number = (
            int(_get_write_name_part(existing_writes[-1], "number")) + 1
            if existing_writes
            else 1
        )
        folder = (
            f"{self.path}/{sequence_number:08d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        )
        # A partition left empty by this write still needs a folder to supersede its old rows.
        for partition in partitions:
            hadoop.make_folder(self.spark, f"{folder}/period={partition}")
        write_metrics = Observation()
        df = conform_to_schema(df, self.schema).observe(
            write_metrics, F.count("*").alias("rows")
        )
        if self.periods:
            writer = df.withColumn("period", self.periods.of_rows()).write.partitionBy(
                "period"
            )
        else:
            writer = df.write
        self._save(writer, folder)
        return write_metrics.get["rows"]

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        configured_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        configured_writer.mode("append").parquet(folder)


def _get_write_name_part(
    write_name: str, part: Literal["number", "kind", "label"]
) -> str:
    return write_name.split(".")[("number", "kind", "label").index(part)]
