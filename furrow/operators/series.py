"""Time series operators for data with skewed keys.

No operator sends a key's entire series to one task. Each series is partitioned into time blocks
that are processed independently, and only the block boundaries are combined.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, block_size: int
) -> DataFrame:
    """Add ``previous``: the non-key columns of the preceding row, or null for a key's first row.

    ``order_col`` must be an integer column that is unique within a key.
    """
    values = F.struct(
        order_col, *(name for name in df.columns if name not in (*keys, order_col))
    )
    with_blocks = df.withColumn("block", F.floor(F.col(order_col) / block_size))
    block_window = Window.partitionBy(*keys, "block").orderBy(order_col)
    lagged = with_blocks.withColumn("previous", F.lag(values).over(block_window))
    boundaries = with_blocks.groupBy(*keys, "block").agg(
        F.min(values).alias("first"), F.max(values).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    first_rows = boundaries.select(
        *keys, "first.*", F.lag("last").over(key_window).alias("previous")
    )
    return (
        lagged.filter(F.col("previous").isNotNull())
        .drop("block")
        .unionByName(first_rows)
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    block_size: int,
    aggregates: Mapping[str, tuple[Column, int, int]],
) -> DataFrame:
    """Add rolling aggregates per key, using range frames over the integer ``order_col``.

    ``aggregates`` maps each output name to ``(aggregate, start_offset, end_offset)``. Rows near a
    block boundary are replicated into neighbouring blocks so every window frame is complete.
    """
    lookback = max(0, *(-start for _, start, _ in aggregates.values()))
    lookahead = max(0, *(end for _, _, end in aggregates.values()))

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / block_size)

    replicated = df.withColumn("position", order_col)
    replicated = replicated.withColumn(
        "block", F.explode(F.sequence(get_block_id(-lookahead), get_block_id(lookback)))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("position")
    rolling_cols = {
        name: aggregate.over(block_window.rangeBetween(start, end))
        for name, (aggregate, start, end) in aggregates.items()
    }
    return (
        replicated.withColumns(rolling_cols)
        .filter(F.col("block") == get_block_id(0))
        .drop("position", "block")
    )


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    time_col: str,
    bucket_fn: Callable[[Column], Column],
) -> DataFrame:
    """Join each interval to the points with the same key that fall within ``bounds``, inclusive.

    ``bucket_fn`` must be a non-decreasing mapping from time to integer. The bucket is part of the
    join key, so an interval is compared only with points in the buckets it covers.
    """
    start, end = map(F.col, bounds)
    buckets = F.explode(F.sequence(bucket_fn(start), bucket_fn(end)))
    bucketed = intervals.filter(start <= end).withColumn("bucket", buckets)
    candidates = bucketed.join(
        points.withColumn("bucket", bucket_fn(F.col(time_col))), [*keys, "bucket"]
    )
    return candidates.filter(F.col(time_col).between(start, end)).drop("bucket")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    max_gap: Column,
    block: Column,
    totals: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Transitively merge each key's intervals that overlap or are at most ``max_gap`` apart.

    The gaps-and-islands merge runs within each ``block`` first, then across blocks. ``totals`` must
    therefore map the other columns to aggregates that can be applied twice, like ``sum`` or ``min``.
    """
    start, end = bounds

    def merge_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start, end)
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = df.withColumn("is_break", F.col(start) > prev_max_end + max_gap)
        islands = flagged.withColumn("chain", F.count_if("is_break").over(window))
        merged = islands.groupBy(*partition_cols, "chain").agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
        )
        return merged.drop("chain")

    return merge_within(
        merge_within(intervals.withColumn("block", block), [*keys, "block"]), keys
    )


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, in bounded chunks."""
    chunk_size = 4096
    chunks = df.withColumn(
        output_col, F.explode(F.sequence(start, end, F.lit(chunk_size)))
    )
    chunk_end = F.least(F.col(output_col) + chunk_size - 1, end)
    return chunks.withColumn(output_col, F.explode(F.sequence(output_col, chunk_end)))
