"""Imagery service clients that call the live HTTP API or replay recorded responses."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.joins import filter_by_keys
from furrow.sources.http import HttpClient


class ImageryService(Protocol):
    """Renders the red and near-infrared bands of a field."""

    def render(
        self, requests_df: DataFrame, attempt: int, journal_path: str
    ) -> DataFrame:
        """Add ``status`` and the response body as ``content``; both are null without a response.

        Responses that are costly to fetch again are persisted under ``journal_path``.
        """


@dataclass(frozen=True)
class HttpImageryService:
    """Posts each row's JSON ``request`` to a rendering service."""

    url: str
    token: str = field(repr=False)
    client: HttpClient = HttpClient(timeout=120.0)

    def render(
        self, requests_df: DataFrame, attempt: int, journal_path: str
    ) -> DataFrame:
        """Call the service once per request that has no response in the journal."""
        self.client.wait_before(attempt)
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Content-Type": "application/json",
        }
        responses_df = self.client.call(
            requests_df, F.lit(self.url), F.col("request"), headers, journal_path
        )
        return responses_df.withColumnRenamed("reply", "content")


@dataclass(frozen=True)
class RecordedImageryService:
    """Replays a table of recorded responses, in ``response_id`` order for each request."""

    replies: DataFrame

    def render(
        self, requests_df: DataFrame, attempt: int, journal_path: str
    ) -> DataFrame:
        """Join each request to the recorded response for its field, exact interval and attempt."""
        join_keys = ["field_id", "date_from", "date_to"]
        attempt_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy("response_id")
        )
        ranked_df = self.replies.select(
            "response_id", *join_keys, attempt_number.alias("turn")
        )
        matched_df = ranked_df.filter(F.col("turn") == attempt).join(
            requests_df, join_keys, "left_semi"
        )
        responses_df = filter_by_keys(self.replies, matched_df.select("response_id"))
        responses_df = responses_df.select(
            *join_keys, "status", F.col("body").alias("content")
        )
        return requests_df.join(responses_df.hint("merge"), join_keys, "left")
