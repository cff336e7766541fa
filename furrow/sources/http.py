"""HTTP calls made from Spark tasks, one per distinct request."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.sources.journal import ResponseJournal

# Takes the URL, the headers, a request body or None, and a timeout in seconds. Returns the
# status code and response body, or raises OSError if there is no response.
Transport = Callable[[str, Mapping[str, str], bytes | None, float], tuple[int, bytes]]

MAX_BACKOFF_SECONDS = 60.0

_RESPONSE_SCHEMA = {
    "call": "struct<url: string, data: binary>",
    "status": "int",
    "reply": "binary",
}


def send(
    url: str, headers: Mapping[str, str], data: bytes | None, timeout: float
) -> tuple[int, bytes]:
    """Send a GET request, or a POST if ``data`` is given. This is the default transport."""
    request = urllib.request.Request(url, data)
    for name, value in headers.items():
        # Credentials must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with bounded concurrency and exponential backoff.

    Attributes:
        concurrency: Maximum number of tasks sending requests concurrently.
        backoff: Initial delay in seconds after an HTTP 429 response and before the first retry.
            The delay doubles with each consecutive 429 or retry.
    """

    concurrency: int = 8
    timeout: float = 30.0
    backoff: float = 1.0
    transport: Transport = send

    def call(
        self,
        df: DataFrame,
        url: Column,
        data: Column,
        headers: Mapping[str, str],
        journal_path: str,
    ) -> DataFrame:
        """Add each row's ``status`` and binary ``reply``; both are null if there is no response.

        Identical requests are deduplicated. Responses are written to ``journal_path`` as they
        arrive, and requests already in the journal are skipped. Headers exist only in the task
        closure, so API keys never appear in a column, file or query plan.
        """
        journal = ResponseJournal(
            df.sparkSession, journal_path, _RESPONSE_SCHEMA, ["call"]
        )
        request = F.struct(url.alias("url"), data.cast("binary").alias("data"))
        requests_df = df.withColumn("call", request)
        pending_df = journal.unanswered(requests_df.select("call").distinct())
        journal.record(
            pending_df.repartition(self.concurrency),
            ThrottledCaller(self, headers).answer,
        )
        # Prevent a broadcast join: the planner only sees the compressed size of the responses.
        return join_lookup(requests_df, journal.read().hint("merge"), ["call"]).drop(
            "call"
        )

    def wait_before(self, attempt: int) -> None:
        """Sleep with capped exponential backoff. The first attempt has no delay."""
        if attempt > 1:
            time.sleep(
                min(self.backoff * 2 ** min(attempt - 2, 32), MAX_BACKOFF_SECONDS)
            )


class ThrottledCaller:
    """Sends one task's requests sequentially, backing off while rate limited."""

    def __init__(self, client: HttpClient, headers: Mapping[str, str]):
        self.client = client
        self.headers = headers
        self.refusals = 0

    def answer(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Send a batch of requests and append the ``status`` and ``reply`` columns."""
        statuses, bodies = zip(
            *(self.send(**request) for request in batch["call"].to_pylist())
        )
        with_status = batch.append_column("status", pa.array(statuses, pa.int32()))
        return with_status.append_column("reply", pa.array(bodies, pa.binary()))

    def send(self, url: str, data: bytes | None) -> tuple[int | None, bytes | None]:
        """Send a request and return the status and body, both None on a transport error."""
        self.client.wait_before(self.refusals + 1)
        try:
            status, body = self.client.transport(
                url, self.headers, data, self.client.timeout
            )
        except (OSError, http.client.HTTPException):
            return None, None
        self.refusals = (
            self.refusals + 1 if status == http.HTTPStatus.TOO_MANY_REQUESTS else 0
        )
        return status, body
