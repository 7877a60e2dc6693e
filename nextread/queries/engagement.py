"""Engagement features and alternative labels derived from the page view log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextread.operators.articles import parse_catalogue
from nextread.operators.interests import with_article_features
from nextread.operators.joins import join_lookup
from nextread.operators.statistics import describe, compute_histogram
from nextread.operators.targets import (
    TARGET_BINS,
    compute_robust_reader_targets,
    compute_robust_view_targets,
    compute_view_targets,
)
from nextread.operators.views import (
    flag_composite_cold_start,
    deduplicate_views,
    compute_engagement_ratios,
    aggregate_reader_engagement,
    with_article_details,
    with_time_since_last_view,
)
from nextread.sources.scratch import materialize
from nextread.sources.tables import read_table


def reader_aggregates(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate time on page, clicks, scroll depth, visits and time between views per reader."""
    return aggregate_reader_engagement(read_table(spark, data_root, "page_views"))


def view_engagement_ratios(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each view's engagement ratios and long-history flag, along with the reader's averages."""
    return compute_engagement_ratios(read_table(spark, data_root, "page_views"))


def composite_cold_start(spark: SparkSession, data_root: str) -> DataFrame:
    """Flag views as cold starts based on a short history, a first visit or low total reading time."""
    return flag_composite_cold_start(read_table(spark, data_root, "page_views"))


def reading_sequence(spark: SparkSession, data_root: str) -> DataFrame:
    """Number each reader's views chronologically and add the hours since the previous view."""
    numbered_df = with_time_since_last_view(
        read_table(spark, data_root, "page_views"), "page_id", numbered=True
    )
    return numbered_df.select(
        "view_id", "user_id", "step_no", "page_id", "viewed_at", "hours_since_last"
    )


def views_with_articles(spark: SparkSession, data_root: str) -> DataFrame:
    """Left join views to article details, flagging whether each article is in the catalogue."""
    return with_article_details(
        read_table(spark, data_root, "page_views"),
        read_table(spark, data_root, "articles"),
    )


def robust_reader_target(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute an engagement score per reader, centred on the median and scaled by the interquartile range."""
    return compute_robust_reader_targets(read_table(spark, data_root, "page_views"))


def robust_target_distribution(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute a histogram of views by their reader's robust score, to compare its spread with the default label's."""
    views_df = read_table(spark, data_root, "page_views")
    labelled_df = join_lookup(
        deduplicate_views(views_df, "user_id"),
        compute_robust_reader_targets(views_df),
        "user_id",
        "inner",
    )
    histogram_df = compute_histogram(
        materialize(labelled_df.select("target"), "view-labels"), "target", TARGET_BINS
    )
    return histogram_df.withColumnRenamed("n_values", "n_views")


def robust_view_target(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute an outlier-resistant engagement score per view that decays steeply with article age."""
    catalogue_df = parse_catalogue(read_table(spark, data_root, "articles"))
    return compute_robust_view_targets(
        read_table(spark, data_root, "page_views"), catalogue_df
    )


def documented_view_target(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute a label from 0 to 100 per view using the documented weights, with defaults for missing metrics."""
    catalogue_df = parse_catalogue(read_table(spark, data_root, "articles"))
    return compute_view_targets(
        read_table(spark, data_root, "page_views"), catalogue_df
    )


def gap_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarize article age at view time in days, hours and minutes, with exact quartiles."""
    age_cols = ["gap_days", "gap_hours", "gap_minutes"]
    views_df = deduplicate_views(
        read_table(spark, data_root, "page_views"), "page_id", "viewed_at"
    )
    views_with_age_df = with_article_features(
        views_df, parse_catalogue(read_table(spark, data_root, "articles")), "viewed_at"
    )
    return describe(
        materialize(
            views_with_age_df.where(col("gap_days") >= 0).select(*age_cols),
            "article-ages",
        ),
        age_cols,
    )
