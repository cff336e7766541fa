"""An exact Jaccard self-join over word n-grams, using vertical partitioning (Rong et al., 2017).

1. N-grams are globally ordered by ascending frequency, and identical sets are deduplicated.
2. Sets can only link if their prefixes in that order overlap. These candidates are grouped into
   blocks of bounded size, and two blocks with overlapping prefixes form a tile.
3. The global order is partitioned into fragments of equal weight, which splits each set into
   segments. Overlaps are counted independently per fragment of a tile, then summed per pair.
4. Each tile emits only link counts and a spanning forest, used to compute connected components.

Exact duplicates take linear work. A family of m distinct near-duplicates has m^2 / 2 pairs whose
links must be counted. These are distributed across tiles as matrix products and are never
materialized as rows.

When only the components are needed, a large family is first linked within its blocks, which takes
linear work. Any resulting component that exceeds one block is oversized, and is recorded in the
``crowd`` column. Its members are already connected, so they are still compared with all other
candidates they overlap, but no longer with each other.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.corpus import (
    configure_batch_size,
    total,
    transient_shuffles,
    unpack_row,
    pack_row,
)
from furrow.llm.overlaps import link_tiles
from furrow.llm.shingles import build_ordered_shingle_sets
from furrow.llm.tallies import SHARD_BYTES
from furrow.operators.components import connected_components
from furrow.operators.joins import join_lookup
from furrow.operators.rows import union_all
from furrow.session import materialize, scratch_tables

# A set's weight is its n-gram count plus a fixed overhead, so a block's weight bounds both its
# size in bytes and its number of sets.
BLOCK_WEIGHT, SET_WEIGHT = 1 << 17, 128


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    fragments: int = 4,
    block_weight: int = BLOCK_WEIGHT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``n`` words forms one shingle. Null or blank
    text has no shingles and is never linked. The threshold is inclusive. Rows that share a
    ``doc_id`` form one document with the union of their shingles, and rows with a null ``doc_id``
    are dropped. Other columns are ignored, and the last three arguments only affect performance.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
        connected component) and, if ``count_links`` is set, ``n_links`` (the number of other
        documents it is directly linked to). The components are exact either way.
    """
    if n < 1 or fragments < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n and fragments must be positive, and the threshold within (0, 1]."
        )
    spark = configure_batch_size(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    with transient_shuffles(spark), scratch_tables(spark, "jaccard") as checkpoint:
        doc_sets = checkpoint(
            build_ordered_shingle_sets(docs, n, min_similarity, shard_bytes).withColumn(
                "set", _set_key()
            )
        )
        sets = checkpoint(_deduplicate_sets(doc_sets))
        candidates = checkpoint(_apply_prefix_filter(sets, min_similarity))
        pivots = _compute_pivots(sets, fragments)

        def compute_links(tiles: DataFrame) -> DataFrame:
            return checkpoint(
                link_tiles(
                    _split_into_segments(sets.join(tiles, "doc_id"), pivots),
                    min_similarity,
                )
            )

        if count_links:
            links, candidates = [], candidates.withColumn(
                "crowd", F.lit(None).cast("bigint")
            )
        else:
            links = [compute_links(_assign_intra_group_tiles(candidates, block_weight))]
            candidates = checkpoint(
                _with_oversized_component(candidates, links[0], block_weight)
            )
        links.append(
            compute_links(
                _assign_tiles(checkpoint(_assign_blocks(candidates, block_weight)))
            )
        )
        result = _expand_to_documents(doc_sets, sets, union_all(links))
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component found by `jaccard_join`.

    If several rows share a retained id, the one whose text sorts first is kept. Rows with a null id
    or no words are never treated as near-duplicates. The output has the same columns as ``docs``.
    """
    components = jaccard_join(docs, n, threshold, count_links=False)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    packed_docs = docs.select("doc_id", pack_row())
    canonical_docs = packed_docs.dropna(subset="doc_id").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    # A plain filter on the row number lets each task deduplicate locally before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        canonical_docs.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return unpack_row(deduplicated.unionByName(packed_docs.filter("doc_id IS NULL")))


def _set_key() -> Column:
    """Return a deduplication key that is equal for identical sets and null if no link is possible.

    A set with an unshared n-gram cannot equal any other, so its ``doc_id`` is used as the key.
    """
    content_hash = F.sha2(F.array_join(F.col("grams").cast("array<string>"), " "), 256)
    key = F.when(F.size("grams") == F.col("n_shingles"), content_hash)
    return F.when(F.size("grams") > 0, key.otherwise(F.col("doc_id").cast("string")))


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per distinct linkable set, identified by its lowest ``doc_id``."""
    return (
        doc_sets.dropna(subset="set")
        .groupBy("set")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("grams").alias("grams"),
        )
    )


def _apply_prefix_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets whose prefix overlaps another's, with the shared n-grams in ``probes``.

    Linked sets share at least ``ceil(threshold * n_shingles)`` n-grams, so their prefixes must
    overlap even when one fewer than that many trailing n-grams are dropped. ``family`` and
    ``highest`` are the minimum and maximum ids among a set and those its prefix overlaps.
    """
    min_overlap = F.expr(
        f"(n_shingles * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
    )
    prefix = F.slice("grams", 1, (F.size("grams") - min_overlap + 1).cast("int"))
    weight = (F.size("grams") + SET_WEIGHT).alias("weight")
    postings = sets.select("doc_id", weight, prefix.alias("prefix")).select(
        "doc_id", "weight", F.explode("prefix").alias("gram")
    )
    id_ranges = postings.groupBy("gram").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    shared_postings = join_lookup(
        postings, id_ranges.filter("lowest < highest"), ["gram"], "inner"
    )
    return shared_postings.groupBy("doc_id", "weight").agg(
        F.min("lowest").alias("family"),
        F.max("highest").alias("highest"),
        F.collect_list("gram").alias("probes"),
    )


def _assign_intra_group_tiles(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition oversized families into blocks and pair each block with itself as a tile.

    Sets are grouped and partitioned twice, by ``family`` and by ``highest``, so that the blocks of
    one partitioning connect those of the other.
    """
    keys = ["way", "family"]
    groupings = F.posexplode(F.array("family", "highest")).alias(*keys)
    exploded = candidates.select("doc_id", "weight", groupings)
    oversized = _count_blocks_per_key(exploded, keys, block_weight).filter("parts > 1")
    block = F.xxhash64(*keys, F.pmod(F.xxhash64("way", "doc_id"), F.col("parts")))
    tile_cols = [block.alias(name) for name in ("block", "left", "right")]
    return join_lookup(exploded, oversized, keys, "inner").select("doc_id", *tile_cols)


def _with_oversized_component(
    candidates: DataFrame, links: DataFrame, block_weight: int
) -> DataFrame:
    """Add ``crowd``: the set's component id in ``links`` if it exceeds one block, otherwise null."""
    linked = candidates.select("doc_id", "weight").join(
        _find_components(links), "doc_id"
    )
    oversized = _count_blocks_per_key(linked, ["component"], block_weight).filter(
        "parts > 1"
    )
    oversized_members = join_lookup(linked, oversized, ["component"], "left_semi")
    return candidates.join(
        oversized_members.selectExpr("doc_id", "component AS crowd"), "doc_id", "left"
    )


def _count_blocks_per_key(
    sets: DataFrame, keys: list[str], block_weight: int
) -> DataFrame:
    """Return the number of blocks needed for each key's sets, as ``parts``."""
    return sets.groupBy(keys).agg(F.ceil(F.sum("weight") / block_weight).alias("parts"))


def _assign_blocks(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Add ``block``. Small families share a block, and large ones are salted across several.

    An oversized component is treated as its own family, so that the neighbouring sets outside it
    are concentrated in few blocks.
    """
    num_blocks = max(math.ceil(total(candidates, F.col("weight")) / block_weight), 1)
    family = F.struct(
        F.isnull("crowd").alias("loose"), F.coalesce("crowd", "family").alias("id")
    )
    sets = candidates.withColumn("family", family)
    salt = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    block = F.pmod(
        F.pmod(F.xxhash64("family"), F.lit(num_blocks)) + salt, F.lit(num_blocks)
    )
    with_block_counts = join_lookup(
        sets, _count_blocks_per_key(sets, ["family"], block_weight), ["family"]
    )
    return with_block_counts.select("doc_id", "probes", "crowd", block.alias("block"))


def _assign_tiles(block_assignments: DataFrame) -> DataFrame:
    """Assign each set one tile per block that contains a set with an overlapping prefix.

    Overlaps within the same oversized component are skipped.
    """
    postings = block_assignments.select(
        "doc_id", "block", "crowd", F.explode("probes").alias("gram")
    )
    gram_blocks = postings.selectExpr(
        "gram", "block AS other", "crowd AS other_crowd"
    ).distinct()
    regular = postings.filter("crowd IS NULL")
    oversized = postings.filter("crowd IS NOT NULL")
    neighbour_blocks = join_lookup(
        gram_blocks, oversized.select("gram", "crowd").distinct(), ["gram"], "inner"
    )
    external_blocks = neighbour_blocks.filter("crowd IS DISTINCT FROM other_crowd")
    matches = join_lookup(regular, gram_blocks, ["gram"], "inner").unionByName(
        join_lookup(oversized, external_blocks, ["gram", "crowd"], "inner")
    )
    tile_cols = [
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
    ]
    return matches.select("doc_id", "block", *tile_cols).distinct()


def _compute_pivots(sets: DataFrame, fragments: int) -> list[int]:
    """Return the pivots that split the global n-gram order into fragments of about equal weight."""
    quantiles = [i / fragments for i in range(1, fragments + 1)]
    grams = sets.select(F.explode("grams").alias("gram"))
    return (grams.agg(F.percentile_approx("gram", quantiles, 100)).first()[0] or [])[
        :-1
    ]


def _split_into_segments(tiled_sets: DataFrame, pivots: list[int]) -> DataFrame:
    def filter_grams(low: int, high: int) -> Column:
        return F.filter("grams", lambda gram: (gram > low) & (gram <= high))

    bounds = [-1, *pivots, 2**63 - 1]
    segmented = tiled_sets.withColumns(
        {
            "n_unshared": F.col("n_shingles") - F.size("grams"),
            "grams": F.array(*map(filter_grams, bounds, bounds[1:])),
        }
    )
    return segmented.select(
        "*", F.posexplode("grams").alias("fragment", "segment")
    ).drop("set", "grams")


def _find_components(links: DataFrame) -> DataFrame:
    components = connected_components(links.selectExpr("doc_id AS a", "lowest AS b"))
    return components.withColumnRenamed("node", "doc_id")


def _expand_to_documents(
    doc_sets: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    linked = link_counts.join(_find_components(links), "doc_id")
    set_results = sets.join(linked, "doc_id", "left").select(
        "set",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    singletons = doc_sets.filter(F.col("set").isNull()).withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    documents = doc_sets.join(set_results, "set").unionByName(singletons)
    return documents.select("doc_id", "n_shingles", "component_id", "n_links")
