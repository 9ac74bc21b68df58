from datetime import date, datetime, timedelta
from urllib.parse import unquote_plus

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.functions import envelopes, times
from clickloom.functions.expressions import is_one_of, literal, quoted
from clickloom.functions.text import matches_wildcards, extract_query_parameter
from clickloom.settings import TimeRange
from tests.support import at, make_df, collect_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
query_pieces = st.sampled_from(
    ["?", "&", "&k=", "k", "=", "+", "%", "%41", "%ff", "%C3%A9", "\n"]
)


def test_quoting_preserves_identifiers_and_string_literals(spark):
    text = 'it\'s a \\ "quote"\n${env:HOME}'
    column_name = "odd.`name`"
    result_df = spark.range(1).selectExpr(
        f"{literal(text)} AS {quoted(column_name)}", is_one_of("'a'", [])
    )
    assert result_df.columns[0] == column_name
    assert collect_rows(result_df) == [(text, False)]


@few_examples
@given(
    st.lists(
        st.tuples(st.text("a\\.%\né😀", max_size=3), st.text("a\\.%_é😀", max_size=3)),
        min_size=200,
    )
)
def test_wildcard_matching_agrees_with_equivalent_regex(spark, pairs):
    def matches_with_regex(text, pattern):
        regex_pattern = "".join(
            {"%": ".*", "_": "."}.get(char) or regex.escape(char) for char in pattern
        )
        return bool(regex.fullmatch(regex_pattern, text, regex.DOTALL))

    actual = collect_rows(
        make_df(spark, "text string, pattern string", pairs),
        "*",
        matches_wildcards("text", "pattern"),
    )
    assert actual == [(*pair, matches_with_regex(*pair)) for pair in pairs]


@few_examples
@given(st.lists(st.lists(query_pieces), min_size=200))
def test_query_parameter_decoding_matches_urllib(spark, token_lists):
    def decode_with_urllib(query):
        parameters = (
            pair.partition("=") for pair in query.removeprefix("?").split("&")
        )
        value = next((value for key, _, value in parameters if key == "k"), "")
        return (
            unquote_plus(value)
            if value and not regex.search("%(?![0-9A-Fa-f]{2})", value)
            else None
        )

    queries = ["".join(tokens) for tokens in token_lists]
    actual = collect_rows(
        make_df(spark, "query string", [(query,) for query in queries]),
        "*",
        extract_query_parameter("query", "k"),
    )
    assert actual == [(query, decode_with_urllib(query)) for query in queries]


def test_time_bucketing_ignores_dst_and_floors_pre_epoch_timestamps(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    df = make_df(spark, "time timestamp_ntz", [(dst_gap_time,), (pre_epoch_time,)])
    day_bucket = times.time_bucket("time", timedelta(days=1))
    assert collect_rows(
        df, times.hour_start("time"), times.week_start("time"), day_bucket
    ) == [
        (datetime(2024, 3, 10, 2), date(2024, 3, 4), 19_792),
        (datetime(1969, 12, 31, 23), date(1969, 12, 29), -1),
    ]


def test_time_range_includes_start_and_excludes_end_and_null(spark):
    df = make_df(spark, "time timestamp_ntz", [(at(-1),), (at(0),), (at(5),), (None,)])
    assert collect_rows(
        df.filter(times.in_time_range("time", TimeRange(at(0), at(5))))
    ) == [(at(0),)]
    assert df.filter(times.in_time_range("time", TimeRange())).count() == 4


def test_int_member_accepts_only_whole_numbers_and_digit_strings(spark):
    expected_ids = {"7": 7, '"007"': 7, "7.0": 7, "-7": -7, "7e0": 7}
    expected_ids |= dict.fromkeys(
        ["7.5", '" 7"', '"7.0"', '"-7"', '""', "true", "null", "[7]", "2147483648"]
    )
    df = make_df(spark, "id string", [(text,) for text in expected_ids])
    element_expr = """parse_json(concat('{"id":', id, '}'))"""
    assert (
        dict(collect_rows(df, "id", envelopes.int_member(element_expr, "id")))
        == expected_ids
    )


def test_envelope_round_trip_preserves_data(spark):
    data = '[{"price":1.50,"schema":"😀"}]'
    df = make_df(spark, "data string", [(data,), (None,)])
    wrapped_df = df.selectExpr(
        f"{envelopes.wrap_in_envelope('data', 'iglu:a')} AS context"
    )
    assert collect_rows(
        wrapped_df,
        envelopes.has_context("context"),
        envelopes.extract_schema_uri("context"),
    ) == [
        (True, "iglu:a"),
        (False, None),
    ]
    assert collect_rows(wrapped_df, envelopes.extract_data_json("context"))[0] == (
        data,
    )
