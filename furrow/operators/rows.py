"""Helpers to filter, deduplicate and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import instant


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in a single job."""
    tagged = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged.groupBy("name").count().collect())


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Other columns break ties.

    Partial aggregation means a hot key sends only one row per task to the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("winner")
    )
    return latest.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def filter_created_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows created strictly before ``cutoff``, as seen by a job running at that time."""
    return df.filter(F.col("created_on") < instant(cutoff))


def filter_created_after(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return the rows created strictly after ``watermark``."""
    return df.filter(F.col("created_on") > instant(watermark))


def split_by_arrival(df: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split rows into batches at ascending ``created_on`` cutoffs. The last holds the remainder."""
    batches = []
    for cutoff in cutoffs:
        batches.append(filter_created_before(df, cutoff))
        df = df.filter(F.col("created_on") >= instant(cutoff))
    return [*batches, df]


def with_pushdown_barrier(df: DataFrame, **columns) -> DataFrame:
    """Add expensive columns and block predicate pushdown so later filters do not recompute them.

    The optimiser pushes a filter below a projection by inlining the projected expressions, but
    does not push it below the generator that produces them.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
