"""Test models and scoring on held-out data."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from clickloom import Migration
from clickloom.jobs import learn
from clickloom.learning.automation import score_visitors
from clickloom.learning.returning import predict_returns
from tests.support import at, make_df, collect_rows


def test_suggested_names_match_the_rules_on_later_events(spark, small_tables):
    predictions = learn.suggest_event_names(spark, small_tables).toArrow().to_pandas()
    labelled = predictions.dropna(subset="rule_name")
    is_correct = labelled.rule_name == labelled.suggested_name
    assert is_correct.mean() >= 0.95
    assert is_correct[labelled.rule_name != "page_view"].mean() >= 0.85
    assert (
        predictions.suggested_name.notna().all()
        and predictions.confidence.between(0, 1).all()
    )
    assert (
        labelled.confidence.mean()
        > predictions.confidence.drop(labelled.index).mean() + 0.2
    )


def test_featureless_events_get_only_known_label_or_null_without_training_data(
    spark, warehouse
):
    warehouse.declare("web", "pages", "new")
    warehouse.add(
        "web_pages",
        warehouse.raw("web.pages", "a"),
        warehouse.raw("web.new", None, received_at=at(days=50)),
    )
    assert collect_rows(learn.suggest_event_names(spark, warehouse.path)) == [
        (None, "web.new", None, None, None)
    ]
    warehouse.rename("web.pages", "page_view", 1)
    assert collect_rows(
        learn.suggest_event_names(spark, warehouse.path), "suggested_name"
    ) == [("page_view",)]


def test_returning_visitors_score_higher_without_data_leakage(spark, small_tables):
    predictions = (
        learn.predict_returning_visitors(spark, small_tables).toArrow().to_pandas()
    )
    num_positives = predictions.returned.sum()
    num_negatives = (~predictions.returned).sum()
    u_statistic = (
        predictions.score.rank()[predictions.returned].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * num_negatives) >= 0.65

    events_df = Migration(spark, small_tables).plain_events()
    cutoff = datetime(2025, 1, 11)
    visitor_events = [
        (visitor, time)
        for visitor, time in collect_rows(
            events_df, "domain_userid", "collector_tstamp"
        )
        if visitor
    ]
    past_counts = Counter(visitor for visitor, time in visitor_events if time < cutoff)
    assert dict(zip(predictions.domain_userid, predictions.past_events)) == past_counts
    assert set(predictions.domain_userid[predictions.returned]) == {
        visitor for visitor, time in visitor_events if time >= cutoff
    } & set(past_counts)

    pre_cutoff_scores_df = predict_returns(
        events_df.where("collector_tstamp < TIMESTAMP_NTZ '2025-01-11'"), cutoff.date()
    )
    scores = dict(zip(predictions.domain_userid, predictions.score))
    assert dict(
        collect_rows(pre_cutoff_scores_df, "domain_userid", "score")
    ) == pytest.approx(scores, abs=1e-6)


def test_visitors_are_scored_with_insufficient_training_history(spark, warehouse):
    warehouse.declare("web", "pages")
    warehouse.add("web_pages", warehouse.raw("web.pages", "a", anonymous_id="v"))
    scores_df = learn.predict_returning_visitors(
        spark, warehouse.path, cut=date(2024, 12, 11)
    )
    assert collect_rows(scores_df) == [("v", 1, False, 0.5)]


def test_flagged_visitors_match_bot_user_agents(spark, small_tables):
    bots_df = (
        Migration(spark, small_tables)
        .plain_events()
        .where("useragent ILIKE '%bot%' AND domain_userid != ''")
    )
    flagged_df = learn.detect_automated_visitors(spark, small_tables).where(
        "is_automated"
    )
    assert (
        set(collect_rows(flagged_df, "domain_userid"))
        == set(collect_rows(bots_df, "domain_userid"))
        != set()
    )


def test_bot_detection_flags_poller_but_not_frequent_reader(spark):
    minutes_by_visitor = {f"casual{n}": [0, 2, 3] for n in range(100)}
    minutes_by_visitor["reader"] = [
        1440 * day + minute
        for day in range(40)
        for minute in (0, 0.2, 0.3, 1, 1.2, 25, 25.5, 26)
    ]
    minutes_by_visitor["poller"] = list(range(0, 1500, 5))
    rows = [
        (
            visitor,
            at(minute),
            None,
            "/" if visitor == "poller" else f"/{minute}",
            "page_view",
        )
        for visitor in minutes_by_visitor
        for minute in minutes_by_visitor[visitor]
    ]
    timestamp_ddl = "collector_tstamp timestamp_ntz, derived_tstamp timestamp_ntz"
    scores_df = score_visitors(
        make_df(
            spark,
            f"domain_userid string, {timestamp_ddl}, page_urlpath string, event string",
            rows,
        )
    )
    assert collect_rows(scores_df.where("is_automated"), "domain_userid") == [
        ("poller",)
    ]


def test_misspelled_and_translated_table_names_are_grouped_by_family(spark, warehouse):
    families = {
        "web.subscribed": (
            ["subscribed", "subcribed", "subscribbed"],
            {"mailing_list": "m", "page_path": "/letters"},
        ),
        "web.promo_see_all_click": (
            ["promo_see_all_click", "promo_se_alle_click", "promo_ver_todo_click"],
            {"slot": 1, "context_page_path": "/story/a"},
        ),
        "web.order_completed": (["order_completed"], {"product_id": "p"}),
    }
    warehouse.declare(
        "web", *(table for tables, _ in families.values() for table in tables)
    )
    for tables, columns in families.values():
        warehouse.add(
            "web_actions",
            *(
                warehouse.raw(f"web.{table}", "e", **columns)
                for table in [tables[0], *tables]
            ),
        )
    assert dict(
        collect_rows(
            learn.group_similar_relations(spark, warehouse.path),
            "source_relation",
            "family",
        )
    ) == {
        f"web.{table}": family
        for family, (tables, _) in families.items()
        for table in tables
    }


def test_relation_families_match_manual_rules(spark, small_tables):
    rename_targets = dict(
        collect_rows(
            Migration(spark, small_tables).routes, "source_relation", "rename_target"
        )
    )
    grouped_df = learn.group_similar_relations(spark, small_tables)
    rows = collect_rows(grouped_df, "source_relation", "family", "suggested_pattern")
    families = {family for _, family, _ in rows}
    majority_count = sum(
        max(
            Counter(rename_targets[row[0]] for row in rows if row[1] == family).values()
        )
        for family in families
    )
    assert len(families) < len(rows) / 3
    assert majority_count / len(rows) >= 0.8
    relation_patterns = [
        (relation, pattern) for relation, _, pattern in rows if pattern
    ]
    assert len(relation_patterns) >= 0.95 * len(rows)
    for relation, pattern in relation_patterns:
        assert not pattern.endswith(".%")
        assert re.fullmatch(re.escape(pattern).replace("%", ".*"), relation)

    assert len({pattern for _, pattern in relation_patterns}) == len(
        {family for _, family, pattern in rows if pattern}
    )
    for family, pattern, false_positives in collect_rows(
        grouped_df.select("family", "suggested_pattern", "outsiders").dropna()
    ):
        matches = re.compile(
            re.escape(pattern).replace("%", ".*").replace("_", ".")
        ).fullmatch
        assert false_positives == sorted(
            relation
            for relation, relation_family, _ in rows
            if relation_family != family and matches(relation)
        )


def test_similarity_distinguishes_page_paths_with_same_first_segment(spark, warehouse):
    paths = {"story_a": "/en/story", "story_b": "/en/story", "story_c": "/en/shop"}
    warehouse.declare("web", *paths)
    warehouse.add(
        "web_actions",
        *(
            warehouse.raw(f"web.{name}", "e", page_path=path)
            for name, path in paths.items()
        ),
    )
    similarity = dict(
        collect_rows(
            learn.group_similar_relations(spark, warehouse.path),
            "source_relation",
            "similarity",
        )
    )
    assert (
        similarity["web.story_a"]
        == similarity["web.story_b"]
        > similarity["web.story_c"] + 0.02
    )
