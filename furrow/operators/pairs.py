"""Frequent pair mining: find items that co-occur in multiple baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.session import materialize


def find_frequent_pairs(memberships: DataFrame, min_baskets: int) -> DataFrame:
    """Return item pairs ``a`` < ``b`` sharing at least ``min_baskets`` baskets, with their ``count``.

    ``memberships`` must contain distinct (``basket``, ``item``) rows and is read several times.

    Enumerating every pair in every basket would let one very large basket dominate the job. Prefix
    filtering avoids this: each item's ``min_baskets - 1`` largest baskets are excluded from
    candidate generation. The smallest basket a frequent pair shares is excluded for neither item,
    so the pair is still found; the few excluded baskets are then checked by lookup. The counts are
    exact.
    """
    basket_sizes = (
        memberships.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    sized_memberships = join_lookup(memberships, basket_sizes, ["basket"], "inner")
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    largest_baskets = sized_memberships.withColumn("rank", rank).filter(
        F.col("rank") < min_baskets
    )
    excluded_df = materialize(largest_baskets.select("basket", "item"))

    def alias_item(df: DataFrame, side: str) -> DataFrame:
        return df.select("basket", F.col("item").alias(side))

    prefix_df = memberships.join(excluded_df, ["basket", "item"], "left_anti")
    cooccurrences = alias_item(prefix_df, "a").join(
        alias_item(prefix_df, "b"), "basket"
    )
    candidates = materialize(
        cooccurrences.filter(F.col("a") < F.col("b")).groupBy("a", "b").count()
    )

    def find_excluded_matches(side: str, other_side: str) -> DataFrame:
        baskets = candidates.select("a", "b").join(alias_item(excluded_df, side), side)
        return baskets.join(
            alias_item(memberships, other_side), ["basket", other_side], "left_semi"
        )

    excluded_matches = (
        find_excluded_matches("a", "b")
        .unionByName(find_excluded_matches("b", "a"))
        .distinct()
    )
    counts = candidates.unionByName(
        excluded_matches.select("a", "b", F.lit(1).alias("count"))
    )
    totals = counts.groupBy("a", "b").agg(F.sum("count").alias("count"))
    return totals.filter(F.col("count") >= min_baskets)
