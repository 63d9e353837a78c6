"""Page through the sales API from the executors, with retries.

The end of a live listing is known only from a reply, so the pages of one run are requested in
order. The runs are spread over the cluster, and pages leave a task as they come.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched, count
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.json_text import UNREADABLE
from tillroll.operators.joins import salted_join
from tillroll.operators.paging import (
    MISSING,
    PAGE,
    RUN,
    classify_replies,
    is_array,
    find_run_stops,
)
from tillroll.operators.ranking import top_k_per_group
from tillroll.scratch import materialize

# What became of a requested page.
KEPT = "kept"
DONE = "done"
FAILED = "failed"

FETCHED_SCHEMA = "feed_id bigint, request_date date, page int, requests int, outcome string, body string"
_FETCHED_ARROW_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "request_date": pa.date32(),
        "page": pa.int32(),
        "requests": pa.int32(),
        "outcome": pa.string(),
        "body": pa.string(),
    }
)
_PAGES_PER_BATCH = 256

# Takes a page number and gives the body of the reply, or None if there is no answer.
RequestPage = Callable[[int], str | None]


class ApiService(Protocol):
    """A way to reach the API."""

    def fetch(
        self, credential: str | None, retries: int, delay_seconds: float
    ) -> DataFrame:
        """The rows that :func:`fetch_pages` describes."""


@dataclass(frozen=True)
class LiveService:
    """A service whose replies are known only when they come, so each run is paged in order.

    ``runs`` has one row per ``feed_id`` and ``request_date``, with whatever else the connection
    needs. ``connect`` is called in the task, with that row and the credential.
    """

    runs: DataFrame
    connect: Callable[[Mapping[str, Any], str | None], RequestPage]

    def fetch(
        self, credential: str | None, retries: int, delay_seconds: float
    ) -> DataFrame:
        connect = self.connect

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pages = (
                run | page
                for batch in batches
                for run in batch.to_pylist()
                for page in paginate(connect(run, credential), retries, delay_seconds)
            )
            for batch in batched(pages, _PAGES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(batch, _FETCHED_ARROW_SCHEMA)

        return self.runs.mapInArrow(fetch, FETCHED_SCHEMA)


@dataclass(frozen=True)
class RecordedService:
    """Recorded ``replies`` in place of the API, to try out a retry policy without any request.

    The k-th request for a page gets its k-th recorded fetch, and its last one ever after.
    No reply depends on another, so all pages are settled side by side and nothing waits.
    """

    replies: DataFrame

    def fetch(
        self, credential: str | None, retries: int, delay_seconds: float
    ) -> DataFrame:
        answers = materialize(self._answers(retries + 1))
        stops = find_run_stops(answers)
        kind = F.col("kind")
        answered = salted_join(answers, stops, RUN, ["page"]).filter(
            "page <= stop_page"
        )
        unanswered = stops.filter(F.col("stop_kind") == MISSING).select(
            *RUN, F.col("stop_page").alias("page"), F.lit(retries + 1).alias("requests")
        )
        bodies = self.replies.groupBy("fetch_id").agg(F.first("body").alias("body"))
        outcome = (
            F.when(is_array(), KEPT).when(kind != UNREADABLE, DONE).otherwise(FAILED)
        )
        # Bodies pack so well that a great many of them would pass for a small broadcast.
        return (
            answered.join(bodies.hint("merge"), "fetch_id")
            .unionByName(unanswered, allowMissingColumns=True)
            .select(*PAGE, "requests", outcome.alias("outcome"), "body")
        )

    def _answers(self, most: int) -> DataFrame:
        """Per page, the ``fetch_id`` and ``kind`` that up to ``most`` ``requests`` end with."""
        fetches = (
            classify_replies(self.replies).select(*PAGE, "fetch_id", "kind").distinct()
        )
        readable = F.when(F.col("kind") != UNREADABLE, F.col("attempt"))

        def final(name: str) -> Column:
            return F.coalesce(
                F.min_by(name, readable), F.max_by(name, "attempt")
            ).alias(name)

        requests = F.coalesce(F.min(readable), F.lit(most)).alias("requests")
        attempts = top_k_per_group(fetches, PAGE, [F.col("fetch_id")], most, "attempt")
        return attempts.groupBy(*PAGE).agg(requests, final("fetch_id"), final("kind"))


def build_http_service(
    runs: DataFrame, connections: int, timeout_seconds: float = 30
) -> LiveService:
    """The live API. Each run's ``url`` is asked with the parameters ``date`` and ``page``."""

    def connect(run: Mapping[str, Any], credential: str | None) -> RequestPage:
        separator = "&" if "?" in run["url"] else "?"
        return lambda page: _http_get(
            run["url"]
            + separator
            + urlencode({"date": run["request_date"], "page": page}),
            credential,
            timeout_seconds,
        )

    distinct_runs = runs.select(*RUN, "url").dropDuplicates(RUN)
    return LiveService(distinct_runs.repartition(connections), connect)


def fetch_pages(
    service: ApiService,
    credential: str | None,
    retries: int = 3,
    delay_seconds: float = 30,
) -> DataFrame:
    """One row per requested page, with its number of ``requests``, ``outcome`` and ``body``.

    A JSON array is ``kept`` and the next page follows. A JSON object ends the run as
    ``done``. Anything else is requested up to ``retries`` more times and then ends the run
    as ``failed``. Every action on the result asks the service again, so write it first.
    """
    if retries < 0 or delay_seconds < 0:
        raise ValueError("retries and delay_seconds must not be negative")
    return service.fetch(credential, retries, delay_seconds)


def paginate(
    request: RequestPage, retries: int, delay_seconds: float
) -> Iterator[dict]:
    """Request the pages of one run, from 1 to the page that ends it."""
    for page in count(1):
        for requests in range(1, retries + 2):
            if requests > 1:
                time.sleep(delay_seconds)
            body = request(page)
            outcome = _classify_response(body)
            if outcome != FAILED:
                break
        yield {"page": page, "requests": requests, "outcome": outcome, "body": body}
        if outcome != KEPT:
            return


def _classify_response(body: str | None) -> str:
    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        reply = json.loads(body or "", parse_constant=refuse)
    except (ValueError, RecursionError):
        return FAILED
    return {list: KEPT, dict: DONE}.get(type(reply), FAILED)


def _http_get(url: str, credential: str | None, timeout_seconds: float) -> str | None:
    request = Request(url)
    if credential:
        request.add_unredirected_header("Authorization", credential)
    try:
        with urlopen(request, timeout=timeout_seconds) as response:
            return response.read().decode()
    except HTTPError as error:
        # The end marker may come as "not found". A refusal or an outage must not pass for one.
        return (
            error.read().decode(errors="replace") if error.code in (400, 404) else None
        )
    except (OSError, HTTPException, UnicodeDecodeError):
        return None
