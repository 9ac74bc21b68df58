"""Test that approximate aggregates and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, sqrt

import pytest

from clickloom import DEFAULTS, Migration
from clickloom.jobs import profile
from clickloom.reports.estimates import DELAY_QUANTILES, KEY_FIELDS
from tests.support import collect_rows


@pytest.fixture(scope="module")
def base(spark, small_tables):
    """Return base rows grouped by source, with all rows also stored under the key None."""
    rows_by_source = defaultdict(list)
    for row in Migration(spark, small_tables).build_base().toArrow().to_pylist():
        rows_by_source[row["source_relation"].partition(".")[0]].append(row)
        rows_by_source[None].append(row)
    return dict(rows_by_source)


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_rolling_visitors(spark, small_tables, base):
    visits = {
        source: {
            (row["collector_tstamp"].date(), row["domain_userid"])
            for row in rows
            if row["domain_userid"]
        }
        for source, rows in base.items()
        if source
    }
    result = collect_rows(profile.approx_rolling_visitors(spark, small_tables))
    expected_keys = {(source, day) for source in visits for day, _ in visits[source]}
    assert sorted(row[:2] for row in result) == sorted(expected_keys)
    for source, end_date, *estimates in result:
        exact_counts = [
            len(
                {
                    visitor
                    for day, visitor in visits[source]
                    if 0 <= (end_date - day).days < window_days
                }
            )
            for window_days in (1, 7, 28)
        ]
        assert estimates == close_to(exact_counts)


def test_field_cardinality(spark, small_tables, base):
    result = collect_rows(profile.approx_field_cardinality(spark, small_tables))
    expected_keys = Counter(
        (source, field.name) for source in base for field in DEFAULTS.fields
    )
    assert Counter(row[:2] for row in result) == expected_keys
    for source, field, non_null_count, distinct_count in result:
        values = [row[field] for row in base[source] if row[field] is not None]
        assert non_null_count == len(values)
        assert distinct_count == (close_to(len(set(values))) if values else 0)


def test_arrival_delays(spark, small_tables, base):
    result = collect_rows(profile.approx_arrival_delays(spark, small_tables))
    assert len(result) == len(base) - 1
    for source, row_count, *quantiles, max_delay in result:
        timestamped_rows = (row for row in base[source] if row["derived_tstamp"])
        delays = sorted(
            (row["collector_tstamp"] - row["derived_tstamp"])
            // timedelta(milliseconds=1)
            for row in timestamped_rows
        )
        assert (row_count, max_delay) == (len(delays), delays[-1])
        for probability, delay in zip(DELAY_QUANTILES.values(), quantiles, strict=True):
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.0005 * row_count + 1
            )


def test_heavy_keys(spark, small_tables, base):
    total = len(base[None])
    exact_counts = Counter(
        (field, row[field])
        for row in base[None]
        for field in KEY_FIELDS
        if row[field] is not None
    )
    result = collect_rows(profile.approx_heavy_keys(spark, small_tables))
    assert (
        {row[:2] for row in result}
        >= {key for key, count in exact_counts.items() if count >= 0.01 * total}
        != set()
    )
    for field, value, estimated_rows, total_rows in result:
        assert total_rows == total and exact_counts[field, value] >= 0.005 * total
        assert abs(estimated_rows - exact_counts[field, value]) <= ceil(0.0025 * total)


def test_ten_percent_visitor_sample_keeps_full_histories_and_is_stable_across_datasets(
    spark, small_tables, tiny_tables, base
):
    histories = defaultdict(list)
    for row in base[None]:
        if row["domain_userid"]:
            histories[row["domain_userid"]].append(row["source_relation"])
    sample = {
        visitor: counts
        for visitor, *counts in collect_rows(
            profile.sample_visitor_histories(spark, small_tables)
        )
    }
    assert abs(len(sample) - len(histories) / 10) <= 1.2 * sqrt(len(histories)) + 1
    assert sample == {
        visitor: [len(histories[visitor]), len(set(histories[visitor]))]
        for visitor in sample
    }

    tiny_rows = collect_rows(
        Migration(spark, tiny_tables).build_base(), "domain_userid"
    )
    common_visitors = {visitor for (visitor,) in tiny_rows} & set(histories)
    tiny_sample = {
        row[0]
        for row in collect_rows(profile.sample_visitor_histories(spark, tiny_tables))
    }
    assert tiny_sample & common_visitors == set(sample) & common_visitors
