"""Generate fuzzed copies of the example tables with frequent ties, nulls, boundary values and hot keys."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from clickloom.presets import RAW_TABLES
from tests.support import INPUT_TABLES, SmallWarehouse

# All values here are synthetic. The last two strings sort differently by code point and by UTF-16 code unit.
TEXTS = [None, "", " ", "a", "A", "a ", "ﬁ", "😀"]
DAYS = [
    *(datetime(2024, 12, day) for day in (2, 18)),
    *(datetime(2025, 1, day) for day in (1, 2, 16)),
]
TIMES = [
    day + timedelta(minutes=minutes, microseconds=micros)
    for day in DAYS
    for minutes in (0, 5, 30, 60)
    for micros in (-1, 0, 0, 1)
]
PAYLOADS = [
    *(
        None,
        "[]",
        "{}",
        "7",
        '"text"',
        '[null,3,"x",[]]',
        '{"name":"a"}',
        '[{"name":""}]',
        '[{"id":1,"name":5}]',
    ),
    '[{"action":1,"id":"02","name":"é😀"},{"id":2,"name":"é😀"}]',
    '[{"action":"tap","id":-3,"name":"a"},{"id":4294967296,"name":"b"}]',
    '{"resource_id":"a","resource_title":"t"}',
    '{"resource_id":5}',
]
QUERY_PIECES = [
    "?",
    "&",
    "&utm_source=",
    "&utm_medium=",
    "&utm_campaign",
    "utm_source=",
    "=",
    "a+b",
    "%41",
    "%",
    "%ff",
]


def fill_fuzzed_warehouse(
    example_dir: str, warehouse: SmallWarehouse, seed: int
) -> None:
    """Load the example rows into the warehouse with random edge-case values in the columns that drive job logic."""
    rng = random.Random(seed)
    raw_choices = {
        "id": [*TEXTS * 5, *map(str, range(900))],
        "anonymous_id": [*TEXTS, *["crawler"] * 9, *"bcdefghijk"],
        "user_id": [*[None] * 20, *TEXTS],
        "previous_id": [*TEXTS, *"bcd"],
        "received_at": TIMES,
        "context_page_search": [
            "".join(rng.choices(QUERY_PIECES, k=6)) for _ in range(200)
        ],
        "context_page_title": [*TEXTS, " a | Example", "| Exa| Examplemple", '"\\\t'],
        "screen_width": [None, "", "-0", "+7", " 7", "7.0", "2147483647", "2147483648"],
        **dict.fromkeys(
            ["timestamp", "sent_at"], [None, datetime(1969, 12, 31, 23, 45), *TIMES]
        ),
        **dict.fromkeys(["context_page_path", "path", "page_path"], [None, "", "/"]),
        **dict.fromkeys(
            [
                "podcast_name",
                "mailing_list",
                "resource_series",
                "resource_id",
                "search_text",
            ],
            TEXTS,
        ),
        **dict.fromkeys(
            [
                "context_campaign_source",
                "context_campaign_medium",
                "context_app_version",
            ],
            TEXTS,
        ),
    }
    rule_choices = {
        "is_active": [True, True, True, False, None],
        "priority": [None, 1, 5, 999_999, 1_000_000],
        "target_event": [
            None,
            "page_view",
            "page_view",
            "page_ping",
            "link_click",
            "sign_up",
        ],
        "table_name": [
            None,
            "pages",
            "PAGES",
            "page_ping",
            "tracks",
            "listen_click",
            "social_link_click",
        ],
        "context_type": [
            "ui_element",
            "email_list",
            "ui_element",
            "email_list",
            "resource",
            "product",
        ],
        "context_data": PAYLOADS,
        "condition_field": [None, "podcast_name", "mailing_list", "resource_series"],
        "condition_operator": [None, "=", "IS NULL", "LIKE"],
        "condition_value": [*TEXTS, "_", "a%"],
    }
    for name in INPUT_TABLES:
        table = pq.read_table(f"{example_dir}/{name}.parquet")
        choices = (
            raw_choices
            if name in RAW_TABLES
            else {} if name == "export_lines" else rule_choices
        )
        fuzzed_cols = [
            field.name
            for field in table.schema
            if field.name in choices and field.type != "int64"
        ]
        rows, overrides_by_key = table.to_pylist(), {}
        for row in rows:
            # Rows with the same first-column value are duplicates, so give them the same fuzzed values.
            row |= overrides_by_key.setdefault(
                row[table.schema[0].name],
                {col: rng.choice(choices[col]) for col in fuzzed_cols},
            )
        warehouse.add(name, *rows)
