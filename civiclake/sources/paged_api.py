"""Fetch records from the source's paginated HTTP API on the executors.

Records are counted per day first, so all pages are known up front and can be fetched independently.
Pages are distributed over a fixed number of connections regardless of skew in daily volume, and
offsets stay small because they reset each day. The counts determine the expected size of every
page, and a day's last page is never full. A size mismatch means the source changed mid-fetch or
serves smaller pages, so the job fails rather than silently missing records.
"""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.sql import literal, aliased_exprs
from civiclake.schemas import SOURCE_FIELDS
from civiclake.storage.scratch import materialize

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PAGE_SIZE = 50_000

# Sends query parameters to the API and returns the response body.
Transport = Callable[[Mapping[str, str]], str]


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests to ``url``. An application token raises the source's rate limit."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60

    def __call__(self, parameters: Mapping[str, str]) -> str:
        request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode(parameters)}"
        )
        request.add_header("Accept", "application/json")
        if self.token:
            request.add_header("X-App-Token", self.token)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


@dataclass(frozen=True)
class PagedApi:
    """API client with configurable page size, concurrency and retries with exponential backoff."""

    transport: Transport
    page_size: int = MAX_PAGE_SIZE
    connections: int = 8
    tries: int = 5
    first_wait_seconds: float = 2
    longest_wait_seconds: float = 30

    def count(self, condition: str) -> int:
        """Return the number of records matching ``condition``."""
        body = self._ask({"$select": "count(*) AS records", "$where": condition})
        return int(json.loads(body)[0]["records"])

    def page(self, condition: str, offset: int) -> str:
        """Fetch one page. ``unique_key`` breaks sort ties, so pages have no overlaps or gaps."""
        return self._ask(
            {
                "$select": ",".join(SOURCE_FIELDS),
                "$where": condition,
                "$order": "created_date,unique_key",
                "$limit": str(self.page_size),
                "$offset": str(offset),
            }
        )

    def _ask(self, parameters: Mapping[str, str]) -> str:
        for attempt in range(self.tries - 1):
            try:
                return _validate_json_array(self.transport(parameters))
            except (OSError, HTTPException, ValueError) as error:
                if _is_non_retryable(error):
                    raise
                time.sleep(
                    min(self.first_wait_seconds * 2**attempt, self.longest_wait_seconds)
                )
        return _validate_json_array(self.transport(parameters))


def fetch_pages(
    spark: SparkSession,
    api: PagedApi,
    start: datetime,
    end: datetime,
    first_page_id: int = 0,
) -> DataFrame:
    """Return the pages of records created in ``[start, end)``, with IDs in chronological order.

    The columns are ``page_id``, ``page_offset`` and ``body``. Every action on the result refetches
    the pages, so it should be written once.
    """

    def count_daily_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                api.count(condition) for condition in batch["condition"].to_pylist()
            ]
            yield batch.append_column("records", pa.array(counts, pa.int64()))

    def download_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, page in enumerate(batch.to_pylist()):
                body = api.page(page["condition"], page["page_offset"])
                if (actual_count := len(json.loads(body))) != page["expected"]:
                    raise RuntimeError(
                        f"{actual_count} records instead of {page['expected']}"
                        f" at offset {page['page_offset']} of {page['condition']}"
                    )
                yield batch.slice(index, 1).append_column("body", pa.array([body]))

    daily_filters_df = _build_daily_filters(spark, start, end, api.connections)
    daily_counts = materialize(
        daily_filters_df.mapInArrow(
            count_daily_records, "day bigint, condition string, records bigint"
        )
    )
    page_requests_df = (
        daily_counts.rows.filter("records > 0")
        .select("*", *aliased_exprs(pages=f"records DIV {api.page_size} + 1"))
        .select(
            "*", *aliased_exprs(earlier_pages="sum(pages) OVER (ORDER BY day) - pages")
        )
        .select("*", *aliased_exprs(page="explode(sequence(0, pages - 1))"))
        .select(
            "condition",
            *aliased_exprs(
                page_id=f"{first_page_id} + earlier_pages + page",
                page_offset=f"page * {api.page_size}",
                expected=f"least(records - page * {api.page_size}, {api.page_size})",
            ),
        )
        .repartition(api.connections, "page_id")
    )
    schema = "condition string, page_id bigint, page_offset bigint, expected bigint, body string"
    return page_requests_df.mapInArrow(download_pages, schema).drop(
        "condition", "expected"
    )


def _build_daily_filters(
    spark: SparkSession, start: datetime, end: datetime, num_partitions: int
) -> DataFrame:
    def build_boundary_sql(day_offset: str) -> str:
        timestamp_sql = (
            f"least({literal(start)} + make_dt_interval({day_offset}), {literal(end)})"
        )
        return f"replace(string({timestamp_sql}), ' ', 'T')"

    template = literal("created_date >= '%s' AND created_date < '%s'")
    num_days = max(0, -((start - end) // timedelta(days=1)))
    return spark.range(0, num_days, numPartitions=num_partitions).select(
        *aliased_exprs(
            day="id",
            condition=f"format_string({template}, {build_boundary_sql('id')}, {build_boundary_sql('id + 1')})",
        )
    )


def _validate_json_array(body: str) -> str:
    if not isinstance(json.loads(body), list):
        raise ValueError("the API did not answer with a JSON array")
    return body


def _is_non_retryable(error: Exception) -> bool:
    """Return whether ``error`` is a permanent HTTP error that a retry will not fix."""
    retryable_statuses = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    is_http_error = isinstance(error, urllib.error.HTTPError)
    return (
        is_http_error
        and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
        and error.code not in retryable_statuses
    )
