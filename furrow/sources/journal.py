"""Persist responses as they arrive, so a restarted job does not repeat recorded requests."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from furrow.operators.joins import anti_join
from furrow.schemas import Schema, to_ddl
from furrow.sources import hadoop
from furrow.sources.files import resolve_filesystem

# A task failure loses at most this many responses.
RESPONSES_PER_BATCH = 64

RequestHandler = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class ResponseJournal:
    """Stores the responses to one round of requests, identified by ``keys``.

    Spark's writer commits output only after the whole job succeeds. Here, each task instead
    commits every batch as a separate Parquet file.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read one response per request, dropping duplicates from task retries."""
        hadoop.make_folder(self.spark, self.folder)
        responses_df = self.spark.read.schema(to_ddl(self.schema)).parquet(
            hadoop.escape(self.folder)
        )
        return responses_df.dropDuplicates(list(self.keys))

    def unanswered(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests that have no stored response."""
        return anti_join(requests_df, self.read(), self.keys)

    def record(
        self, requests_df: DataFrame, answer: RequestHandler = lambda batch: batch
    ) -> None:
        """Apply ``answer`` to each batch of requests and write the responses immediately."""
        write_partition = partial(
            _write_responses, hadoop.qualify_path(self.spark, self.folder), answer
        )
        requests_df.mapInArrow(write_partition, "replies bigint").write.format(
            "noop"
        ).mode("append").save()


def _write_responses(
    folder: str, answer: RequestHandler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(folder)
    for batch in batches:
        for start in range(0, len(batch), RESPONSES_PER_BATCH):
            responses = answer(batch.slice(start, RESPONSES_PER_BATCH))
            file_id = uuid.uuid4().hex
            # Readers skip dot-prefixed names, so they never see a partially written file.
            pq.write_table(
                pa.table(responses), f"{base}/.{file_id}", filesystem=filesystem
            )
            filesystem.move(f"{base}/.{file_id}", f"{base}/{file_id}.parquet")
            yield pa.record_batch({"replies": [len(responses)]})
