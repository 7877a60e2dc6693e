"""Engagement labels: the ranker's 0 to 100 training target, and alternatives that are robust to outliers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    rint,
    struct,
    when,
)

from nextread.columns import ENGAGEMENT_METRICS
from nextread.operators.interests import with_article_features
from nextread.operators.statistics import compute_exact_quantiles
from nextread.operators.views import deduplicate_views, total, with_time_since_last_view
from nextread.sources.scratch import materialize

TARGET_RANGE = 100
# Number of histogram bins used to assess the target distribution.
TARGET_BINS = 50
# The history size that leaves a score unchanged, and the article age in days that halves it.
TYPICAL_HISTORY_SIZE = 130
HALVING_AGE_DAYS = 50
# Default values for null score inputs.
SCORE_DEFAULTS = {
    "number_of_clicks": 0,
    "time_on_page": 0,
    "scroll_percentage": 0,
    "minutes_since_last": 60,
    "history_size": TYPICAL_HISTORY_SIZE,
    "gap_days": HALVING_AGE_DAYS,
}


@dataclass(frozen=True)
class EngagementWeights:
    """Weights per click, second on the page and percent scrolled, and the penalty per hour since the last view."""

    click: float = 1.0
    second: float = 2.0
    scroll: float = 1.5
    pause_hour: float = 0.5


DOCUMENTED_WEIGHTS = EngagementWeights(
    click=1.0, second=1.5, scroll=1.0, pause_hour=1.0
)


def compute_engagement_score(
    weights: EngagementWeights = EngagementWeights(),
) -> Column:
    """Return the weighted engagement score, scaled by history size, decayed by article age and floored at 0.

    A negative age says nothing about the article version that was read, so it is treated as missing.
    """
    inputs = {name: col(name) for name in SCORE_DEFAULTS}
    inputs["gap_days"] = when(inputs["gap_days"] >= 0, inputs["gap_days"])
    imputed = {
        name: coalesce(inputs[name], lit(default))
        for name, default in SCORE_DEFAULTS.items()
    }
    base_score = (
        weights.click * imputed["number_of_clicks"]
        + weights.second * imputed["time_on_page"] / 1000
        + weights.scroll * imputed["scroll_percentage"]
        - weights.pause_hour * imputed["minutes_since_last"] / 60
    )
    score = (
        base_score
        * (imputed["history_size"] / TYPICAL_HISTORY_SIZE)
        / (1 + imputed["gap_days"] / HALVING_AGE_DAYS)
    )
    return greatest(lit(0.0), score)


def with_scaled_target(
    scored: DataFrame, target_range: int = TARGET_RANGE
) -> DataFrame:
    """Add ``target``: ``log1p(raw_score)``, min-max scaled to an integer from 0 to ``target_range``.

    If all scores are equal, every target is 0. ``scored`` is scanned twice.
    """
    log_score = log1p("raw_score")
    log_min = col("bounds.lowest")
    log_max = col("bounds.highest")
    bounds = scored.agg(
        struct(F.min(log_score).alias("lowest"), F.max(log_score).alias("highest"))
    )
    target = when(
        log_max > log_min,
        rint(target_range * (log_score - log_min) / (log_max - log_min)),
    ).otherwise(0)
    return (
        scored.withColumn("bounds", bounds.scalar())
        .withColumn("target", target.cast("int"))
        .drop("bounds")
    )


def with_robust_target(scored: DataFrame) -> DataFrame:
    """Add ``target``: ``raw_score`` centred on its median and divided by its interquartile range, if nonzero."""
    materialized = materialize(scored, "raw-scores")
    q1, median, q3 = compute_exact_quantiles(materialized, ["raw_score"])["raw_score"]
    if median is None:
        return materialized.withColumn("target", col("raw_score"))
    return materialized.withColumn(
        "target", (col("raw_score") - median) / (q3 - q1 or 1.0)
    )


def compute_view_targets(
    views: DataFrame,
    catalogue: DataFrame,
    weights: EngagementWeights = DOCUMENTED_WEIGHTS,
    target_range: int = TARGET_RANGE,
) -> DataFrame:
    """Compute the engagement score and target for every view, using defaults for missing inputs."""
    input_columns = (
        "page_id",
        "history_size",
        "number_of_clicks",
        "time_on_page",
        "scroll_percentage",
    )
    has_user_and_timestamp = col("user_id").isNotNull() & col("viewed_at").isNotNull()
    unique_views = with_time_since_last_view(
        views.where(has_user_and_timestamp), *input_columns
    ).unionByName(
        deduplicate_views(
            views.where(~has_user_and_timestamp), "viewed_at", *input_columns
        ),
        allowMissingColumns=True,
    )
    scored = with_article_features(unique_views, catalogue, "viewed_at").select(
        "view_id", compute_engagement_score(weights).alias("raw_score")
    )
    return with_scaled_target(materialize(scored, "view-scores"), target_range)


def compute_robust_reader_targets(views: DataFrame) -> DataFrame:
    """Compute a robust-scaled engagement score per reader, or null for readers with no scroll values.

    Weights: 1 per click, 1 per percent of mean scroll, 1.5 per half second, and -1 per 20 minutes of mean view interval.
    """
    score = (
        total("number_of_clicks")
        + 1.5 * total("time_on_page") / 500
        + avg("scroll_percentage")
        + 2 * log1p(total("page_visits_count"))
        - avg("minutes_since_last") / 20
    )
    return with_robust_target(
        with_time_since_last_view(views, *ENGAGEMENT_METRICS)
        .groupBy("user_id")
        .agg(score.alias("raw_score"))
    )


def compute_robust_view_targets(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute a robust-scaled score for each view after publication, decayed by article age in days.

    Weights: 1 each per click, half second and percent scrolled, and -1 per 50 minutes since the last view.
    """
    base_score = (
        col("number_of_clicks")
        + col("time_on_page") / 500
        + col("scroll_percentage")
        - col("minutes_since_last") / 50
    )
    unique_views = with_time_since_last_view(
        views, "page_id", "number_of_clicks", "time_on_page", "scroll_percentage"
    )
    post_publication_views = with_article_features(
        unique_views, catalogue, "viewed_at"
    ).where(col("gap_days") >= 0)
    score = (base_score / (1 + col("gap_days"))).alias("raw_score")
    return with_robust_target(
        post_publication_views.select("view_id", "user_id", "page_id", score)
    )
