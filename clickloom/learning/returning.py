"""Predict which visitors will return."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from clickloom.analytics.visitors import HAS_VISITOR
from clickloom.functions.expressions import literal, to_aliased_columns
from clickloom.functions.text import is_non_empty
from clickloom.sinks.scratch import materialize, staged

# Visitor features, aggregated from daily activity before a cutoff date. Counts include only `recent` days, so they
# are comparable between the earlier training cutoff and the later scoring cutoff.
FEATURES = {
    "days_away": "ln(min(days_ago))",
    "recent_days": "log1p(count_if(recent))",
    "recent_events": "log1p(sum(if(recent, events, 0)))",
    "recent_span": "log1p(coalesce(max(days_ago) FILTER (WHERE recent) - min(days_ago), 0))",
    "signed_in": "double(any(signed_in AND days_ago IS NOT NULL))",
    "off_web": "double(any(off_web AND days_ago IS NOT NULL))",
}


def predict_returns(
    final_df: DataFrame, cutoff: date, horizon_days: int = 21
) -> DataFrame:
    """Score each visitor seen before `cutoff` by probability of returning within the horizon, with the actual outcome.

    A logistic regression is trained at a cutoff one horizon earlier, so no data from `cutoff` on leaks into a score.
    """
    daily_activity = materialize(
        final_df.filter(HAS_VISITOR)
        .groupBy("domain_userid", *to_aliased_columns(day="to_date(collector_tstamp)"))
        .agg(
            *to_aliased_columns(
                events="count(*)",
                signed_in=f"any({is_non_empty('user_id')})",
                off_web="every(page_url IS NULL)",
            )
        )
    )
    with staged(
        _build_visitor_features(
            daily_activity, cutoff - timedelta(days=horizon_days), horizon_days
        )
    ) as training_df:
        score_expr = _fit_score_expression(training_df)
    return _build_visitor_features(daily_activity, cutoff, horizon_days).selectExpr(
        "domain_userid", "past_events", "returned", f"{score_expr} AS score"
    )


def _build_visitor_features(
    daily_activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    return (
        daily_activity.filter(f"day < {literal(cutoff + timedelta(days=horizon_days))}")
        .selectExpr(
            "*",
            f"if(day < {literal(cutoff)}, datediff({literal(cutoff)}, day), NULL) AS days_ago",
        )
        .selectExpr("*", f"days_ago <= {horizon_days} AS recent")
        .groupBy("domain_userid")
        .agg(
            *to_aliased_columns(
                past_events="sum(nvl2(days_ago, events, 0))",
                returned="any(days_ago IS NULL)",
                **FEATURES,
            )
        )
        .filter("past_events > 0")
    )


def _fit_score_expression(training_df: DataFrame) -> str:
    """Fit the model and return it as a SQL expression, or return the smoothed base rate if either class is missing."""
    n_visitors, n_returned = training_df.selectExpr(
        "count(*)", "count_if(returned)"
    ).first()
    if n_returned in (0, n_visitors):
        return f"double({(n_returned + 1) / (n_visitors + 2)})"
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training_df
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        vectors.selectExpr("features", "double(returned) AS label")
    )
    terms = " + ".join(
        f"double({weight}) * {name}"
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return f"1 / (1 + exp(-(double({model.intercept}) + {terms})))"
