"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

Only headers are shuffled by payload digest, and they are reduced to one original per digest before
the join, so even a payload shared by a third of the pages does not cause skew. Payloads are not
shuffled if the revisit table is small enough to broadcast; otherwise they are shuffled with the
capture in the join key.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm import warc_records
from furrow.llm.corpus import BATCH_BYTES, configure_batch_size, transient_shuffles
from furrow.operators.joins import is_broadcastable, join_lookup
from furrow.session import materialize, scratch_tables
from furrow.sources import hadoop
from furrow.sources.files import resolve_filesystem

# Below this size, a revisit record's extra headers take more space than the payload.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL = 3

_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "stated_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures for `write_archives`."""
    return pages.select(
        "page_id",
        "url",
        F.lit(None).cast("string").alias("date"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        F.col("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per capture with newly generated headers, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the
    lowest ``page_id`` becomes the response and the others become revisits. Null ids sort last, and
    ties are broken by lowest URL and date. Duplicate rows produce duplicate records. A null payload
    defaults to empty, a null URL to ``about:blank`` and a null date to the write time. Empty input
    produces no archives.

    Each task attempt writes its own files, so only those listed in the manifest are valid output.

    Args:
        captures: ``page_id``, ``url``, ``date`` (ISO 8601), ``content_type`` and ``payload``. Other
            columns are ignored.
        folder: Output directory. Must be accessible to all executors and not contain a manifest.
    """
    spark = configure_batch_size(captures.sparkSession)
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("payload", F.lit(b""))
    prepared_df = captures.select(
        _page_sort_key("url", F.coalesce("date", F.lit(now)).alias("date")).alias(
            "capture"
        ),
        F.coalesce("content_type", F.lit("application/octet-stream")).alias(
            "content_type"
        ),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    headers = prepared_df.where(F.col("size") >= min_revisit_bytes).select(
        "digest", "capture"
    )

    with transient_shuffles(spark), scratch_tables(spark, "revisits") as checkpoint:
        revisits = checkpoint(_find_revisits(checkpoint(headers)))
        revisits = (
            F.broadcast(revisits) if is_broadcastable(revisits, 8 << 20) else revisits
        )
        records = prepared_df.join(revisits, ["digest", "capture"], "left").withColumn(
            "payload", F.when(F.col("original").isNull(), F.col("payload"))
        )
        write_partition = partial(
            _write_files, hadoop.qualify_path(spark, folder), now, archive_bytes
        )
        manifest = records.mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        )
        return materialize(manifest, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``records`` and ``bytes`` for each archive written by `write_archives`."""
    return spark.read.parquet(hadoop.escape(f"{folder}/manifest"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the response and revisit records from the archive at each fully qualified ``path``.

    Files ending in ``.gz`` are decompressed, and archives of any size are streamed. Revisits have a
    null ``payload``. A corrupt archive raises an error, and null paths are skipped.
    """
    spark = configure_batch_size(files.sparkSession)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = files.select("path").dropna().repartition(num_partitions)
    return paths.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join the revisits from `read_archives` to their responses on ``stated_digest``.

    Returns:
        One row per record: ``page_id``; ``payload_bytes`` and ``payload_digest`` (SHA-256),
        computed from the stored payload; ``record_type``; ``refers_to``, the lowest page id among a
        revisit's responses; ``record_id`` and ``url``. Unmatched revisits have nulls in the columns
        taken from the response.
    """
    with_payload_stats = records.withColumns(
        {
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    headers = materialize(
        with_payload_stats.select(*columns, "record_id", "url", "stated_digest")
    )
    resolved = _fill_from_originals(headers, "payload_bytes", "payload_digest")
    return resolved.select(*columns, "refers_to", "record_id", "url")


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit from `read_archives` with its response's payload, or null if unmatched.

    Pass the result to `write_archives` to merge and deduplicate archives.
    """
    return _fill_from_originals(records, "payload")


def _page_sort_key(*tiebreakers: Column | str) -> Column:
    """Build a struct that sorts by ``page_id``, nulls last, and then by ``tiebreakers``."""
    return F.struct(
        F.col("page_id").isNull().alias("lacks_id"), "page_id", *tiebreakers
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return ``digest``, ``capture`` and ``original`` for all but each payload's first capture."""
    originals = headers.groupBy("digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("captures")
    )
    joined = join_lookup(
        headers, originals.where("captures > 1").drop("captures"), ["digest"], "inner"
    )
    return joined.where(F.col("capture") != F.col("original")).distinct()


def _fill_from_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from its original response, and add ``refers_to``."""
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("stated_digest").agg(
        F.min(_page_sort_key(*columns)).alias("original")
    )
    revisits = join_lookup(
        records.where("record_type = 'revisit'"), originals, ["stated_digest"]
    )
    original_cols = {name: F.col("original")[name] for name in columns}
    filled = revisits.withColumns(
        original_cols | {"refers_to": F.col("original.page_id")}
    )
    return filled.drop("original").unionByName(
        responses.withColumn("refers_to", F.lit(None))
    )


def _write_files(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to archives, gzipping each record separately so readers can seek to it."""
    filesystem, base_path = resolve_filesystem(folder)
    filesystem.create_dir(base_path)
    records = (
        warc_records.build_capture_record(row)
        for batch in batches
        for row in batch.to_pylist()
    )
    record = next(records, None)
    while record:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        count = 0
        with filesystem.open_output_stream(
            f"{base_path}/{file_name}", compression=None
        ) as file:
            file.write(
                gzip.compress(
                    warc_records.build_warcinfo_record(file_name, date), GZIP_LEVEL
                )
            )
            while record and (not count or file.tell() < archive_bytes):
                file.write(gzip.compress(record, GZIP_LEVEL))
                record, count = next(records, None), count + 1
            size = file.tell()
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "records": [count], "bytes": [size]}
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, path = resolve_filesystem(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path), BATCH_BYTES
        ) as stream:
            records, buffered_bytes = [], 0
            for record in warc_records.read_captures(stream):
                records.append(record)
                buffered_bytes += max(len(record["payload"] or b""), 512)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
