"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_expr: Column
) -> DataFrame:
    """Compute the ``count`` and ``median`` of a non-null ``value_col`` per key.

    Spark's built-in ``median`` collects all of a group's values in one buffer. This instead uses a
    histogram to locate the median bucket and sorts only that bucket's distinct values.
    ``bucket_expr`` must be an integer expression that is non-decreasing in the value.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    value_counts = value_counts.withColumn("bucket", bucket_expr)
    histogram = value_counts.groupBy(*keys, "bucket").agg(F.sum("rows").alias("rows"))
    histogram = histogram.withColumn(
        "count", F.sum("rows").over(Window.partitionBy(*keys))
    )
    median_buckets = _filter_median_ranks(
        histogram.withColumn("below", F.lit(0)), keys, "bucket"
    ).drop("rows")
    median_values = _filter_median_ranks(
        value_counts.join(median_buckets, [*keys, "bucket"]),
        [*keys, "bucket"],
        value_col,
    )
    return median_values.groupBy(*keys, "count").agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )


def _filter_median_ranks(
    counts: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep entries that span a median rank, adding each one's preceding row count to ``below``."""
    running_total = F.sum("rows").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    ranked_df = counts.withColumn(
        "below", F.col("below") + running_total - F.col("rows")
    )
    rows_below = F.col("below")
    row_count = F.col("rows")
    total_count = F.col("count")
    return ranked_df.filter(
        (2 * rows_below <= total_count) & (2 * (rows_below + row_count) >= total_count)
    )
