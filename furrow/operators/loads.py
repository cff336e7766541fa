"""Idempotent table load strategies."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import EPOCH, instant
from furrow.operators.joins import anti_join
from furrow.operators.rows import filter_created_after, get_latest_per_key
from furrow.session import cached
from furrow.sources.stored import StoredTable, Table


class IncrementalLoadResult(NamedTuple):
    """The starting watermark of an incremental load and the number of rows appended."""

    mark: datetime
    rows: int


def insert_if_absent(rows: DataFrame, target: Table, keys: Sequence[str]) -> int:
    """Append rows with new keys and return their count. Existing rows are never rewritten."""
    return target.append(anti_join(rows, target.read(), keys))


def merge(
    rows: DataFrame,
    target: StoredTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    periods: Collection[str] | None = None,
) -> None:
    """Overwrite the existing rows with ``merge_fn(existing, rows)``.

    For a time-partitioned table, only the partitions that ``rows`` affect are read and rewritten,
    so a row must stay in its original partition. Callers that know all affected partitions can
    pass them as ``periods``, which avoids caching the rows and an extra pass over them.
    """
    if not target.periods or periods is not None:
        target.replace(merge_fn(target.read(periods), rows), periods)
        return
    with cached(rows):
        periods = target.periods_of(rows)
        target.replace(merge_fn(target.read(periods), rows), periods)


def upsert(
    rows: DataFrame,
    target: StoredTable,
    keys: Sequence[str],
    periods: Collection[str] | None = None,
) -> None:
    """Replace existing rows with matching keys and insert the rest. Key matching is null-safe.

    See `merge` for ``periods``.
    """

    def apply_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        old_df = existing_df.withColumn("is_new", F.lit(False))
        new_df = new_df.withColumn("is_new", F.lit(True))
        return get_latest_per_key(
            old_df.unionByName(new_df.select(*old_df.columns)), keys, ["is_new"]
        )

    merge(rows, target, apply_updates, periods)


def full_refresh(rows: DataFrame, target: Table) -> int:
    """Overwrite the target and return the number of rows written. An empty source is a no-op."""
    return 0 if rows.isEmpty() else target.replace(rows)


def read_after_watermark(
    source: DataFrame | StoredTable, watermark: datetime
) -> DataFrame:
    """Read rows created strictly after ``watermark``, pruning earlier partitions where possible."""
    if isinstance(source, StoredTable):
        source = (
            source.read_since(watermark)
            if _is_partitioned_by_created_on(source)
            else source.read()
        )
    return filter_created_after(source, watermark)


def read_created_on_day(table: Table, day: date) -> DataFrame:
    """Read rows created on ``day``, pruning other partitions where possible."""
    df = (
        table.read([table.periods.of(day)])
        if _is_partitioned_by_created_on(table)
        else table.read()
    )
    day_start, day_end = (
        instant(datetime.combine(day, time_of_day))
        for time_of_day in (time.min, time.max)
    )
    return df.filter(F.col("created_on").between(day_start, day_end))


def append_newer(
    source: DataFrame | StoredTable, target: Table
) -> IncrementalLoadResult:
    """Append the rows created after the target's latest ``created_on``.

    Only an empty target starts from the Unix epoch. If the watermark cannot be read, the error
    propagates, since reloading from the start would duplicate every row.
    """
    watermark = target.latest("created_on") or EPOCH
    return IncrementalLoadResult(
        watermark, target.append(read_after_watermark(source, watermark))
    )


def _is_partitioned_by_created_on(table: Table) -> bool:
    partitioning = isinstance(table, StoredTable) and table.periods
    return bool(partitioning) and partitioning.column == "created_on"
