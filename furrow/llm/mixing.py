"""Mix sources to target weights by upsampling and downsampling their documents.

Documents are never grouped: sizes are summed per source before any shuffle, and each document is
then sampled independently. The source table also stays distributed, so high-cardinality sources
such as web hosts are supported.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.corpus import unpack_row, pack_row
from furrow.llm.words import word_count
from furrow.session import configure_session, materialize


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (by default, the word count of ``text``) per ``source`` as ``source_size``.

    Null sources form one group, null sizes count as 0, and duplicate rows are counted each time.
    """
    size = F.coalesce(word_count(F.col("text")) if size is None else size, F.lit(0))
    return materialize(docs.groupBy("source").agg(F.sum(size).alias("source_size")))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to sources in code point order, nulls last."""
    ordered = sources.orderBy(F.asc_nulls_last("source")).select(
        pack_row(),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("serial"),
    )
    ordered = materialize(ordered)
    partitions = ordered.groupBy("part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    # This global window processes only one row per partition, regardless of the number of sources.
    offset = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    indexed = ordered.join(
        partitions.select("part", (offset - F.col("first")).alias("shift")), "part"
    )
    weight_idx = ((F.col("serial") + F.col("shift")) % len(weights)).cast("int")
    return unpack_row(
        indexed, weight=F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def plan_mix(
    sources: DataFrame, scale: float = 1.0, max_rate: float = math.inf
) -> DataFrame:
    """Add each source's ``target`` size and the sampling ``rate`` needed to reach it.

    A budget of ``scale`` times the total ``source_size`` is allocated in proportion to ``weight``.
    Each target is capped at ``max_rate`` times its source's size, and the excess is redistributed
    until no target exceeds its cap. Sources with a null or zero size or weight get target and
    rate 0.
    """
    size = F.coalesce("source_size", F.lit(0))
    weight = F.when((size > 0) & (F.col("weight") > 0), F.col("weight").cast("double"))
    sources = materialize(sources)
    cap = size * float(max_rate)

    # The target per unit of weight can only increase as more sources reach their cap.
    unit_target, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * unit_target
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        unit_target = (scale * total_size - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped

    target = F.when(weight.isNull(), 0.0).otherwise(F.least(cap, weight * unit_target))
    rate = F.when(weight.isNull(), 0.0).otherwise(
        F.least(target / size, F.lit(max_rate))
    )
    return sources.withColumns({"target": target, "rate": rate})


def resample_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once more with probability ``rate % 1``.

    ``copy`` numbers a document's rows from 1. Sampling uses a hash of ``seed`` and ``doc_id``, so
    it is deterministic across reruns and task retries, and rows with the same id (including null)
    get the same random value. Documents whose source is missing from the plan are dropped, and
    empty input produces empty output.
    """
    configure_session(docs.sparkSession)
    packed = docs.select(pack_row())
    rates = plan.select(F.col("source").alias("planned"), "rate")
    with_rates = packed.join(rates, F.col("row.source").eqNullSafe(F.col("planned")))

    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / 2.0**53
    )
    n_copies = F.floor("rate") + (random_value < F.col("rate") % 1).cast("int")
    copy_numbers = F.when(n_copies > 0, F.sequence(F.lit(1), n_copies.cast("int")))
    resampled = with_rates.select("row", F.explode(copy_numbers).alias("copy"))
    return unpack_row(resampled, copy=F.col("copy"))
