from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.llm import copies
from clickloom.llm.copies import join_to_duplicates, number_duplicates
from clickloom.sinks.scratch import Scratch
from tests.support import row_multiset, make_df

DUPLICATE_COUNTS = {"once": 1, "a full chunk": 8, "one more": 9, "hot": 800}


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 8)
    return make_df(
        spark,
        "name string, note string",
        [(name, None) for name in Counter(DUPLICATE_COUNTS).elements()],
    )


def test_duplicate_rows_are_numbered_consecutively(spark, rows):
    expected = Counter(
        (name, None, copy)
        for name, count in DUPLICATE_COUNTS.items()
        for copy in range(count)
    )
    with Scratch(spark) as scratch:
        assert row_multiset(number_duplicates(rows, scratch)) == expected


def test_join_matches_every_duplicate_without_partition_skew(spark, rows):
    expected = Counter(
        (name.upper(), copy)
        for name, count in DUPLICATE_COUNTS.items()
        for copy in range(count)
    )
    with Scratch(spark) as scratch:
        joined_df = join_to_duplicates(
            rows.selectExpr("name", "upper(name) AS text"),
            number_duplicates(rows, scratch),
            "name",
        )
        assert row_multiset(joined_df, "text", "copy") == expected
        assert (
            max(
                row_multiset(
                    joined_df.select(F.spark_partition_id().alias("task"))
                ).values()
            )
            < DUPLICATE_COUNTS["hot"] / 2
        )
