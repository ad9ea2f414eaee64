"""Synthetic edge-case input rows for the tests. The malformed JSON is intentional."""

import json
import math
import random
from datetime import timedelta

from tests.support import at, delivery, make_feed_line, page, record

TEXT_VARIANTS = {
    "agency": [None, "", " dot ", "DOT", "n\u00a0y", "hpd\u3000", "ZZZ"],
    "agency_name": [None, " ", "Roads", " Roads\t", "roads", "Élan"],
    "complaint_type": [
        None,
        "\t",
        "heating",
        "Noise  Residential",
        "Theater",
        "Straße",
        "Rodent\u200b",
        "Street Sign",
        "it's 100% ${odd}\\",
    ],
    "descriptor": [None, "loud", "LOUD ", "deep"],
    "borough": [None, "", "Unspecified", "staten\u2003 island", "Bronx", " BRONX\r\n"],
    "community_board": [
        None,
        "",
        "07 BRONX",
        " 07 BRONX",
        "99999999999 BRONX",
        "0 Unspecified",
    ],
    "status": [None, "closed", "Closed", "in-progress", "Cancel"],
    "open_data_channel_type": [None, "phone", "ONLINE", " mobile"],
    "bbl": [None, "", "1", "1 "],
    "council_district": [None, 0, 7],
    "latitude": [
        None,
        math.nan,
        math.inf,
        0.0,
        -0.0,
        40.4,
        40.95,
        40.7000005,
        40.7000015,
    ],
    "longitude": [None, math.nan, -74.3, -73.7, -73.9000005],
    "resolution_description": [None, "\u0085", " x " * 2000],
    "loaded_at": [
        None,
        "2024-01-01 06:00",
        "2024-01-01 06:00:00.000001",
        "2025-12-24 06:00",
    ],
    "due_date": [None, "2025-12-24 06:00", "2025-12-31 23:59:59.999999", "2026-01-01"],
}

# Includes the history boundaries and the hours that daylight saving time skips or repeats.
STORED_TIMES = [
    "2018-05-05",
    "2019-12-31 23:59:59.999999",
    "2020-01-01",
    "2024-02-29 07:59:59",
    "2024-03-10 02:30:00.9",
    "2024-11-03 01:30",
    "2025-06-30 18:00",
    "2025-07-01",
    "2025-12-23 23:30",
]
BATCH_TIMES = [*STORED_TIMES[-4:], "2025-12-28 23:59:59", "2025-12-29", "2026-01-02"]
SECONDS_TO_CLOSE = [
    None,
    -1,
    -0.000001,
    0,
    0.9,
    18,
    180,
    86400,
    86400.9,
    86401,
    259200,
    259201,
    7e8,
]

TIME_TEXTS = [
    "2025-12-26",
    "2025-12-26 08:00:00",
    "2025-12-26T08:00:00Z",
    "2025-12-26T08:00:00.25-05:00",
    "2024-03-10T02:30:00",
    "2019-12-31T23:59:59",
    "2025-02-30",
    "2025-12-26T24:00:00",
    "2025",
    "2025-12-26T08:00",
    " 2025-12-26",
    "2025-12-26Z",
    "2025-12-26\n",
    "12/26/2025",
    "",
    None,
    20251226,
]
NUMBER_TEXTS = [
    "7",
    " 7 ",
    "+7",
    "-7",
    "7.0",
    7,
    7.5,
    "7d",
    "NaN",
    "40,7",
    ".5",
    "",
    "9" * 30,
    None,
]

MALFORMED_JSON = [
    None,
    "",
    "null",
    "<html>down</html>",
    '"text"',
    "[1]",
    "[null]",
    "[[]]",
    "7",
    '[{"unique_key": "cut',
    '{"unique_key": "cut',
    "[{}] trailing",
    "{} {}",
    "[{}],[{}]",
    "{'a': 1}",
]


def deliveries(created_times: list[str], num_rows: int, seed: int) -> list[dict]:
    """Generate random edge-case Bronze rows with duplicates and a hot key on a third of them."""
    choose = random.Random(seed).choice
    keys = [*(f"odd-{i}" for i in range(num_rows // 2 + seed)), "odd-1 ", "", "k" * 60]
    rows = []
    for i in range(num_rows):
        created = at(choose(created_times))
        seconds = choose(SECONDS_TO_CLOSE)
        fields = {name: choose(values) for name, values in TEXT_VARIANTS.items()}
        closed = None if seconds is None else created + timedelta(seconds=seconds)
        key = choose(keys) if i % 3 else "hot"
        rows.append(delivery(key, created_date=created, closed_date=closed, **fields))
    return rows + rows[:10] + rows[:1] * 20


def records() -> list[dict]:
    """Build source records with every edge-case timestamp and number, plus undeclared fields."""
    rows = [record(f"time-{text}", text, closed_date=text) for text in TIME_TEXTS]
    rows += [record(f"due-{text}", "2025-12-27", due_date=text) for text in TIME_TEXTS]
    rows += [
        record("number", "2025-12-27", council_district=text, latitude=text)
        for text in NUMBER_TEXTS
    ]
    extras = {
        "Status": "x",
        "pin": {"status": "inner"},
        "tags": [],
        "note": "{text}",
        "unset": None,
    }
    return [
        *rows,
        {},
        record(None),
        record("", "2025-12-27"),
        record(12, "2025-12-27", **extras),
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for the four input tables that grow with data volume."""
    stored_rows = deliveries(STORED_TIMES, 450, seed=1)
    bodies = [
        records(),
        [],
        f" {json.dumps([record('padded')])}\n",
        json.dumps(record("bare")),
    ]
    pages = [page(i, body) for i, body in enumerate([*bodies, *MALFORMED_JSON])]
    lines = [
        make_feed_line(i, payload)
        for i, payload in enumerate([*records(), "[{}]", *MALFORMED_JSON])
    ]
    return {
        "service_requests": stored_rows,
        "request_batch": deliveries(BATCH_TIMES, 150, seed=200) + stored_rows[:30],
        "api_pages": [*pages, *pages[:6], page(99, None, "2026-01-05")],
        "feed_lines": lines + lines[::3],
    }
