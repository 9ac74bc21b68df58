"""Suggest standard event names using a classifier trained on events that already match a rename rule."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from clickloom.functions.expressions import (
    literal,
    to_aliased_columns,
    quoted,
    string_array,
)
from clickloom.settings import Settings
from clickloom.sinks.scratch import materialize

NUM_HASHED_FEATURES = 2**14


def suggest_names_after_cutoff(
    deduplicated_df: DataFrame, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Train on deduplicated events with a rename target received before `cutoff`, and suggest names from then on."""
    cutoff_condition = f"collector_tstamp >= {literal(cutoff)}"
    events = materialize(
        add_feature_tokens(deduplicated_df, settings).selectExpr(
            f"{cutoff_condition} AS is_later",
            "event_id",
            "source_relation",
            "rename_target AS rule_name",
            "tokens",
        )
    )
    training_df = events.filter("NOT is_later AND rule_name IS NOT NULL")
    return suggest_names(training_df, events.filter("is_later")).drop(
        "is_later", "tokens"
    )


def add_feature_tokens(events: DataFrame, settings: Settings) -> DataFrame:
    """Add `tokens` from each base row's event, name, tracker and non-null properties. The relation isn't used."""
    property_exprs = [
        f"nvl2({quoted(name)}, {literal(f'has:{name}')}, NULL)"
        for name in settings.condition_fields
    ]
    feature_exprs = [
        "concat('event:', coalesce(lower(event), ''))",
        "concat('name:', coalesce(lower(trim(event_name)), ''))",
        "concat('tracker:', coalesce(name_tracker, ''))",
        *property_exprs,
    ]
    words_expr = r"regexp_extract_all(lower(concat_ws(' ', event, event_name)), r'[\p{L}\p{N}]+', 0)"
    tokens_expr = f"array_distinct(array_compact(concat(array({', '.join(feature_exprs)}), {words_expr})))"
    return events.selectExpr("*", f"{tokens_expr} AS tokens")


def suggest_names(training_df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `suggested_name` and `confidence` to events, using naive Bayes trained to predict `rule_name` from `tokens`.

    Training examples are deduplicated and weighted by log count, so that high-volume page views don't dominate
    rare events. The model's size depends only on the number of names, and scoring needs no shuffle.
    """
    weighted_df = materialize(
        training_df.groupBy("rule_name", "tokens").agg(
            *to_aliased_columns(weight="log1p(count(*))")
        )
    )
    if weighted_df.isEmpty():
        return events.selectExpr(
            "*", "string(NULL) AS suggested_name", "double(NULL) AS confidence"
        )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    indexer = StringIndexer(
        inputCol="rule_name", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(weighted_df)
    model = NaiveBayes(smoothing=0.001, weightCol="weight").fit(
        hashing_tf.transform(indexer.transform(weighted_df))
    )
    # Correlated tokens make naive Bayes overconfident, so normalize the log scores by the token count.
    odds_expr = "exp((score - array_max(scores)) / size(tokens))"
    return (
        model.transform(hashing_tf.transform(events))
        .withColumn("scores", vector_to_array("rawPrediction"))
        .selectExpr(
            *map(quoted, events.columns),
            f"{string_array(indexer.labels)}[int(prediction)] AS suggested_name",
            f"1 / aggregate(scores, 0D, (total, score) -> total + {odds_expr}) AS confidence",
        )
    )
