"""Live HTTP and recorded clients for the soil, weather and soil-climate services."""

from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.feeds import SOIL
from furrow.operators.joins import join_lookup
from furrow.operators.rows import union_all
from furrow.session import new_work_path
from furrow.sources.http import HttpClient
from furrow.sources.journal import ResponseJournal

_REQUEST_KEY = ["feed", "source_id"]


class Service(Protocol):
    """Interface for fetching the responses to a request plan."""

    def answer(
        self,
        requests_df: DataFrame,
        run_date: date,
        attempt: int,
        journal_path: str | None,
    ) -> DataFrame:
        """Add ``response_id``, ``status`` and ``body`` to each request (null if no response).

        If ``journal_path`` is given, responses are persisted there as they arrive, and requests
        already in the journal reuse their stored response.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays a table of recorded responses, in ``response_id`` order for each request."""

    replies: DataFrame

    def answer(
        self,
        requests_df: DataFrame,
        run_date: date,
        attempt: int,
        journal_path: str | None,
    ) -> DataFrame:
        """Join each request to the response recorded for its feed, location, date and attempt."""
        join_keys = ["feed", "lon", "lat"]
        attempt_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy("response_id")
        )
        responses_df = (
            self.replies.filter(F.col("call_date") == run_date)
            .withColumn("turn", attempt_number)
            .filter(F.col("turn") == attempt)
        )
        joined_df = join_lookup(
            requests_df,
            responses_df.select(*join_keys, "response_id", "status", "body"),
            join_keys,
        )
        if not journal_path:
            return joined_df
        journal = ResponseJournal(
            requests_df.sparkSession, journal_path, dict(joined_df.dtypes), _REQUEST_KEY
        )
        journal.record(journal.unanswered(joined_df))
        return journal.read().join(requests_df, _REQUEST_KEY, "left_semi")


@dataclass(frozen=True)
class HttpService:
    """Calls the live services, deduplicating requests for the same coordinates.

    Attributes:
        soil_url: Base URL of the soil service, which needs no API key.
        weather_url: Base URL of the weather and soil-climate service.
        access_key: Sent to the weather service in the ``Authorization`` header.
    """

    soil_url: str
    weather_url: str
    access_key: str = field(repr=False)
    client: HttpClient = HttpClient()

    def answer(
        self,
        requests_df: DataFrame,
        run_date: date,
        attempt: int,
        journal_path: str | None,
    ) -> DataFrame:
        """Call each distinct URL once and join the response to all matching requests."""
        self.client.wait_before(attempt)
        journal_path = journal_path or new_work_path(
            requests_df.sparkSession, "replies"
        )
        is_soil = F.col("feed") == SOIL.name
        auth_headers = {"Authorization": self.access_key}
        services = {
            f"{journal_path}/soil": (is_soil, build_soil_url(self.soil_url), {}),
            f"{journal_path}/hourly": (
                ~is_soil,
                build_hourly_url(self.weather_url),
                auth_headers,
            ),
        }
        responses_df = union_all(
            self.client.call(
                requests_df.filter(feed_filter), url, F.lit(None), headers, folder
            )
            for folder, (feed_filter, url, headers) in services.items()
        )
        return responses_df.select(
            *requests_df.columns,
            F.lit(None).cast("bigint").alias("response_id"),
            "status",
            F.try_validate_utf8(F.col("reply").cast("string")).alias("body"),
        )


def build_soil_url(base_url: str) -> Column:
    """Build the URL for a soil request, with properties and depths as repeated query parameters."""
    return _build_url(
        base_url,
        lon=F.array(_format_coordinate("lon")),
        lat=F.array(_format_coordinate("lat")),
        property=F.split("measures", ","),
        depth=F.split("depths", ","),
        value=F.array("value_key"),
    )


def build_hourly_url(base_url: str) -> Column:
    """Build the URL for a weather or soil-climate request."""
    return _build_url(
        base_url,
        lat=F.array(_format_coordinate("lat")),
        lng=F.array(_format_coordinate("lon")),
        params=F.array("measures"),
        start=F.array("start_date"),
        end=F.array("end_date"),
        source=F.array("value_key"),
    )


def _format_coordinate(col_name: str) -> Column:
    """Format a coordinate without scientific notation, even for values near zero."""
    return F.call_function("format_number", F.col(col_name), F.lit("0.############"))


def _build_url(base_url: str, **query_params: Column) -> Column:
    def encode_param(name: str, values: Column) -> Column:
        return F.transform(
            values, lambda value: F.concat(F.lit(f"{name}="), F.url_encode(value))
        )

    query = F.concat_ws(
        "&", *(encode_param(name, values) for name, values in query_params.items())
    )
    return F.concat(F.lit(base_url.rstrip("/") + "/"), "endpoint", F.lit("?"), query)
