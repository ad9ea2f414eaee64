"""Tests for paginated API ingestion, using a fake API, URL and token."""

import io
import json
import re
from unittest.mock import Mock, patch
from urllib.error import HTTPError

import pytest

from civiclake.bronze.load import land_pages, load_pages
from civiclake.sources.paged_api import HttpTransport, PagedApi
from tests.support import at, make_input_df, page, record, collect_tuples


def make_flaky_transport(records: list[dict]):
    """Return a transport that serves `records` and times out on each request's first attempt."""
    seen_requests = set()

    def transport(params):
        if str(params) not in seen_requests:
            seen_requests.add(str(params))
            raise TimeoutError
        start, end = re.findall("'(.*?)'", params["$where"])
        matches = [entry for entry in records if start <= entry["created_date"] < end]
        if "$offset" not in params:
            return json.dumps([{"records": str(len(matches))}])
        matches.sort(
            key=lambda entry: [entry[name] for name in params["$order"].split(",")]
        )
        return json.dumps(matches[int(params["$offset"]) :][: int(params["$limit"])])

    return transport


def test_ingestion_lands_all_records_and_resumes_from_cursor(warehouse):
    records = [record(f"busy-{i}", "2024-03-02T12:00:00") for i in range(23)]
    records += [
        record(f"edge-{day}", f"2024-03-0{day}T00:00:00") for day in (1, 2, 4, 6)
    ]
    api = PagedApi(
        make_flaky_transport(records), page_size=5, connections=3, first_wait_seconds=0
    )

    first_batch_df = land_pages(
        warehouse, api, end=at("2024-03-05"), start=at("2024-03-01")
    )
    assert collect_tuples(first_batch_df, "page_id", "page_offset") == list(
        enumerate([0, 0, 5, 10, 15, 20, 0])
    )
    assert load_pages(warehouse).loaded_rows == 26

    second_batch_df = land_pages(warehouse, api, end=at("2024-03-07"))
    assert collect_tuples(second_batch_df, "page_id") == [(7,), (8,)]
    assert load_pages(warehouse).loaded_rows == 2
    assert load_pages(warehouse).loaded_rows == 0
    loaded_keys = [
        key for (key,) in collect_tuples(warehouse.bronze.read(), "unique_key")
    ]
    assert loaded_keys == sorted(
        ["edge-4", *(entry["unique_key"] for entry in records)]
    )


@pytest.mark.parametrize(
    ("body", "error"),
    [
        ("<html>", "JSONDecodeError"),
        ("[{}, {}]", "2 records instead"),
        ("[]", "0 records instead"),
    ],
)
def test_ingestion_writes_nothing_on_invalid_json_or_count_mismatch(
    warehouse, body, error
):
    def transport(params):
        return body if "$offset" in params else '[{"records": "1"}]'

    api = PagedApi(transport, page_size=2, first_wait_seconds=0)
    with pytest.raises(Exception, match=error):
        land_pages(warehouse, api, end=at("2020-01-02"))
    assert not warehouse.landing.exists()


def test_ingestion_fails_when_source_caps_page_size(warehouse):
    transport = make_flaky_transport(
        [record(str(i), "2020-01-01T12:00:00") for i in range(25)]
    )
    api = PagedApi(
        lambda params: transport({**params, "$limit": "5"}), 10, first_wait_seconds=0
    )
    with pytest.raises(Exception, match="5 records instead of 10"):
        land_pages(warehouse, api, end=at("2020-01-02"))


def test_fetched_and_supplied_pages_with_same_id_are_both_loaded(spark, warehouse):
    load_pages(
        warehouse, make_input_df(spark, [page(0, [record("given")])], "api_pages")
    )
    api = PagedApi(make_flaky_transport([record("pulled")]), first_wait_seconds=0)
    assert collect_tuples(
        land_pages(warehouse, api, end=at("2024-03-05")), "page_id"
    ) == [(0,)]
    load_pages(warehouse)
    assert collect_tuples(warehouse.bronze.read(), "unique_key") == [
        ("given",),
        ("pulled",),
    ]


def test_retries_with_exponential_backoff_up_to_five_attempts():
    rate_limit_error = HTTPError("https://api.invalid", 429, "slow down", None, None)
    transport = Mock(
        side_effect=[rate_limit_error, '{"error": true}', "[{", OSError(), "[]"]
    )
    with patch("time.sleep") as mock_sleep:
        assert PagedApi(transport, longest_wait_seconds=10).page("true", 0) == "[]"
        assert [call.args[0] for call in mock_sleep.call_args_list] == [2, 4, 8, 10]
        failing_transport = Mock(side_effect=rate_limit_error)
        with pytest.raises(HTTPError):
            PagedApi(failing_transport).page("true", 0)
    assert failing_transport.call_count == 5


def test_forbidden_request_is_not_retried():
    transport = Mock(
        side_effect=HTTPError("https://api.invalid", 403, "no", None, None)
    )
    with pytest.raises(HTTPError):
        PagedApi(transport).count("true")
    assert transport.call_count == 1


def test_http_transport_sends_params_and_token_but_omits_token_from_repr():
    transport = HttpTransport(
        "https://api.invalid/requests.json", token="made-up-token"
    )
    with patch(
        "urllib.request.urlopen", return_value=io.BytesIO(b"[]")
    ) as mock_urlopen:
        assert transport({"$limit": "5"}) == "[]"
    request = mock_urlopen.call_args.args[0]
    assert request.full_url == "https://api.invalid/requests.json?%24limit=5"
    assert request.get_header("X-app-token") == "made-up-token"
    assert "made-up-token" not in repr(transport)
