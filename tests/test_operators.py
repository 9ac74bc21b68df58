"""Test skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from clickloom.operators import skew
from clickloom.operators.caps import first_rows_per_relation, cap_rows_per_relation
from clickloom.operators.graphs import connected_components, follow_pointers
from clickloom.operators.timelines import fill_forward, number_sessions, summarize_spans
from tests.support import at, row_multiset, make_df, collect_rows


@pytest.mark.parametrize("cap", [1, 7, 60, 1000])
def test_first_rows_per_relation_selects_lowest_load_ids(spark, cap):
    rng = random.Random(cap)
    load_ids = {
        "dense": list(range(500)),
        "sparse": [rng.randrange(-(2**62), 2**62) for _ in range(300)],
        "copies": [5] * 200 + [rng.randrange(12) for _ in range(30)],
        "small": [3],
    }
    rows = [
        (relation, load_id, f"row {load_id}")
        for relation, ids in load_ids.items()
        for load_id in ids
    ]
    rng.shuffle(rows)
    base_df = make_df(
        spark, "source_relation string, load_id long, copies string", rows
    )
    assert row_multiset(first_rows_per_relation(base_df, cap)) == Counter(
        (relation, load_id, f"row {load_id}", row_number)
        for relation, ids in load_ids.items()
        for row_number, load_id in enumerate(sorted(ids)[:cap], start=1)
    )


@pytest.mark.parametrize("crowded_rows", [1, 50, 10_000])
def test_fill_forward_is_consistent_for_skewed_and_non_skewed_keys(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(1)
    keys = ["crawler"] * 12 + [None, *"abcdefgh"]
    times = [None, at(days=-20_069), *(at(quarter / 4) for quarter in range(80))]
    rows = [
        (n, rng.choice(keys), rng.choice(times), rng.choice([n % 7, *[None] * 9]))
        for n in range(600)
    ]

    def get_expected_value(key, time, value):
        if value is not None or key is None or time is None:
            return value
        candidates = [
            (t, -v)
            for _, k, t, v in rows
            if k == key and v is not None and t is not None and t <= time
        ]
        return -max(candidates)[1] if candidates else None

    input_df = make_df(spark, "n int, key string, time timestamp_ntz, value int", rows)
    filled_df = fill_forward(input_df, ["key"], "time", "value")
    assert row_multiset(filled_df, "n", "value") == Counter(
        (n, get_expected_value(*row)) for n, *row in rows
    )


def test_sessions_from_spans_equal_sessions_from_events(spark):
    rng, gap = random.Random(2), timedelta(minutes=30)
    intervals = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
        3 * gap,
    ]
    rows, expected = [], Counter()
    for key, time in [("now", at()), ("around 1970", at(days=-20_068))]:
        session_index = 1
        for interval in [timedelta(0), *rng.choices(intervals, k=150)]:
            time, session_index = time + interval, session_index + (interval > gap)
            rows.append((key, time))
            expected[key, session_index] += 1
    spans_df = summarize_spans(
        make_df(spark, "key string, time timestamp_ntz", rows),
        "key",
        "time",
        gap,
        events="count(*)",
    )
    sessions_df = (
        number_sessions(spans_df, "key", gap)
        .groupBy("key", "session_index")
        .sum("events")
    )
    assert {
        (key, session_index): event_count
        for key, session_index, event_count in collect_rows(sessions_df)
    } == expected


def test_salted_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    skewed_df = make_df(
        spark,
        "key string, n int",
        [("hot" if n % 2 else f"k{n % 30}", n) for n in range(300)] + [(None, 0)],
    )
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "H"), ("k2", "K"), ("unused", "U"), (None, "N")],
    )
    assert row_multiset(
        skew.salted_join(skewed_df, lookup_df, ["key"], "n")
    ) == row_multiset(skewed_df.join(lookup_df, "key"))


@pytest.mark.parametrize("cap", [1, 500])
def test_row_cap_is_exact_with_duplicate_rows(spark, cap):
    relation_expr = "if(id < 400, 'small', string(id % 2)) AS source_relation"
    base_df = spark.range(20_000).selectExpr(relation_expr, "id * (id % 2) AS load_id")
    counts_df = (
        base_df.groupBy("source_relation").count().toDF("source_relation", "raw_rows")
    )
    assert row_multiset(
        cap_rows_per_relation(base_df, counts_df, cap), "source_relation"
    ) == {("small",): min(cap, 400), ("0",): cap, ("1",): cap}


def test_connected_components_handles_chains_stars_cycles_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(f"chain{n:03}" for n in range(200)),
        *(("hub", f"leaf{n}") for n in range(300)),
    ]
    edges += [("alone", "alone"), ("x", "y"), ("y", "x"), ("x", "y")]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
    actual = defaultdict(list)
    for node, component in collect_rows(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_follow_pointers_resolves_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(4)
    targets = dict(pairwise(f"chain{n}" for n in range(70)))
    targets |= dict(pairwise(["tail2", "tail1", "a", "b", "c", "a"]))
    targets |= {f"n{n}": f"n{rng.randrange(110)}" for n in range(100)}

    def resolve_chain(node):
        for hops in range(1, len(targets) + 1):
            node = targets[node]
            if node not in targets:
                return node, hops
        return None

    result = collect_rows(
        follow_pointers(
            make_df(spark, "node string, target string", list(targets.items()))
        )
    )
    assert len(result) == len(targets)
    assert {
        node: (end_node, hops) if is_resolved else None
        for node, end_node, hops, is_resolved in result
    } == {n: resolve_chain(n) for n in targets}
