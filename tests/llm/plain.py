"""Test data helpers and brute-force reference implementations of the corpus operators."""

import itertools
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def sample(data_dir, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def make_text(word_count: int, prefix: str = "w") -> str:
    """Generate a text of ``word_count`` distinct words."""
    return " ".join(f"{prefix}{index}" for index in range(word_count))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list[str], length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def jaccard_groups(docs, n: int, threshold: str) -> list[tuple]:
    """Compare all pairs and return (ID, shingle count, connected component, degree) per document."""
    min_similarity = Fraction(threshold)
    shingles = defaultdict(set)
    for doc_id, text in docs:
        tokens = words((text or "").encode().lower().decode())
        shingles[doc_id] |= set(sliding_windows(tokens, min(n, len(tokens)) or 1))
    neighbors = {doc_id: set() for doc_id in shingles}
    for (a, left), (b, right) in itertools.combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_similarity
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
    components = {}
    for root_id in sorted(shingles):
        queue = [root_id]
        for doc_id in queue:
            if doc_id not in components:
                components[doc_id] = root_id
                queue += neighbors[doc_id]
    return sorted(
        (key, len(shingles[key]), components[key], len(neighbors[key]))
        for key in shingles
    )


def remove_repeated_passages(docs, length: int) -> list[tuple]:
    """Return (ID, word count, removed word count, remaining words) per document."""
    min_doc_ids = {}
    for doc_id, text in sorted(docs, key=lambda doc: -doc[0]):
        min_doc_ids |= dict.fromkeys(sliding_windows(words(text), length), doc_id)
    results = []
    for doc_id, text in docs:
        tokens = words(text)
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(tokens, length))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        remaining_words = [
            word for index, word in enumerate(tokens) if index not in removed_indices
        ]
        results.append((doc_id, len(tokens), len(removed_indices), remaining_words))
    return sorted(results)


def exhaustive_search(
    vectors: dict, query_ids, k: int, score_fn, sign: int
) -> list[tuple]:
    """Return (query ID, rank, ID, score) for each query's top ``k`` hits by ascending ``sign * score``."""
    hits = []
    for query_id in query_ids:
        query_vector = vectors[query_id]
        candidate_ids = [
            key
            for key in vectors
            if key != query_id and len(vectors[key]) == len(query_vector)
        ]
        scores = {key: score_fn(query_vector, vectors[key]) for key in candidate_ids}
        top_ids = sorted(candidate_ids, key=lambda key: (sign * scores[key], key))[:k]
        hits += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return sorted(hits)


def distance(a, b) -> float:
    return float(np.linalg.norm(np.subtract(a, b)))


def product(a, b) -> int:
    return sum(x * y for x, y in zip(a, b))
