"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import materialize

MAX_BROADCAST_BYTES = 64 << 20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was just grouped by the join keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A side already partitioned by the keys skips that shuffle, which would leave the
    hot key to a single task. Wrapping its keys in an expression forces the shuffle.
    """
    rekeyed_df = lookup_df.withColumns(
        {key: F.when(F.col(key).isNotNull(), F.col(key)) for key in keys}
    )
    return df.join(rekeyed_df, list(keys), how)


def anti_join(
    df: DataFrame, target: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return rows whose key is not in ``target``. Duplicates are kept and null keys never match.

    Set ``unique`` when joining on the target's primary key: it cannot be skewed, so the shuffle
    that deduplicates the keys is skipped. The result is the same either way.
    """
    target_keys = target.select(*keys)
    return join_lookup(
        df, target_keys if unique else target_keys.distinct(), keys, "left_anti"
    )


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether ``df`` is small enough to broadcast.

    The extra pass pays off when the other side of a join contains whole files or payloads, which
    Spark would otherwise shuffle before discovering that this side is small.
    """
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def join_wide_rows(
    narrow_df: DataFrame, wide_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``narrow_df`` to file or pixel data, broadcasting it if small to avoid a shuffle.

    Without a hint, the planner would estimate from the files' compressed size and broadcast them.
    """
    narrow_df = materialize(narrow_df)
    return wide_df.join(
        (
            F.broadcast(narrow_df)
            if is_broadcastable(narrow_df)
            else narrow_df.hint("merge")
        ),
        list(keys),
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    stored: bool = False,
) -> DataFrame:
    """Filter a wide ``df`` to rows whose non-null key is in ``keys_df``, which has only key columns.

    A daily incremental load selects few keys and a rebuild selects nearly all, so either the
    included or the excluded keys can be broadcast. ``df`` is shuffled only if neither set is small.

    The keys are read for both the size check and the join, so they are first materialized in the
    work folder. Set ``stored`` to skip this if they are read directly from a table.
    """
    keys_df = keys_df if stored else materialize(keys_df)
    keys = keys_df.columns
    if is_broadcastable(keys_df, max_bytes):
        return df.join(F.broadcast(keys_df), keys, "left_semi")
    excluded_keys_df = materialize(
        anti_join(df.select(*keys).distinct(), keys_df, keys)
    )
    if is_broadcastable(excluded_keys_df, max_bytes):
        return df.join(F.broadcast(excluded_keys_df), keys, "left_anti")
    return join_lookup(df, keys_df, keys, "left_semi")
