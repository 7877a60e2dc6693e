"""Exact and approximate profiling queries for data quality, traffic patterns and popularity."""

from pyspark.sql import DataFrame, SparkSession

from nextread.columns import ENGAGEMENT_METRICS
from nextread.operators.histories import format_history_timestamps
from nextread.operators.popularity import (
    estimate_most_viewed,
    get_most_viewed_with_text,
    build_coview_matrix,
)
from nextread.operators.profiling import (
    count_column_matches,
    count_daily_views,
    summarize_engagement_by_user_type,
    estimate_audience,
    summarize_history_sizes,
    compute_null_ratios,
    find_duplicate_keys,
    count_views_by_hour_and_weekday,
)
from nextread.operators.statistics import compute_approx_quartiles
from nextread.operators.views import deduplicate_views
from nextread.sources.tables import read_table


def duplicate_keys(spark: SparkSession, data_root: str) -> DataFrame:
    """Find duplicate keys in the reader history and article tables."""
    duplicate_readers = find_duplicate_keys(
        read_table(spark, data_root, "reader_histories"), "user_id", "reader_histories"
    )
    return duplicate_readers.unionByName(
        find_duplicate_keys(
            read_table(spark, data_root, "articles"), "page", "articles"
        )
    )


def timestamp_copy_check(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the history rows where ``timestamp_history_new`` equals ``timestamp_history``."""
    histories = read_table(spark, data_root, "reader_histories")
    return count_column_matches(histories, "timestamp_history", "timestamp_history_new")


def history_size_examples(spark: SparkSession, data_root: str) -> DataFrame:
    """Count readers per history length, with one example of each length."""
    return summarize_history_sizes(read_table(spark, data_root, "reader_histories"))


def history_times_as_text(spark: SparkSession, data_root: str) -> DataFrame:
    """Format each reader's raw timestamps as datetime strings and include the time range across all histories."""
    return format_history_timestamps(read_table(spark, data_root, "reader_histories"))


def joined_null_ratios(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the null ratio per column after joining page views to articles."""
    return compute_null_ratios(
        read_table(spark, data_root, "page_views"),
        read_table(spark, data_root, "articles"),
    )


def views_per_day(spark: SparkSession, data_root: str) -> DataFrame:
    """Count page views per calendar day."""
    return count_daily_views(read_table(spark, data_root, "page_views"))


def views_by_hour_and_weekday(spark: SparkSession, data_root: str) -> DataFrame:
    """Count page views by hour of day and by day of week."""
    return count_views_by_hour_and_weekday(read_table(spark, data_root, "page_views"))


def engagement_by_user_type(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the mean and dispersion of clicks, time on page and scroll depth per user type."""
    return summarize_engagement_by_user_type(read_table(spark, data_root, "page_views"))


def most_read_articles(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the 10 most viewed pages with their article text."""
    return get_most_viewed_with_text(
        read_table(spark, data_root, "page_views"),
        read_table(spark, data_root, "articles"),
    )


def coview_matrix(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the shared readers for each pair of the 100 most viewed pages."""
    return build_coview_matrix(read_table(spark, data_root, "page_views"))


def approx_audience_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute approximate distinct reader and page counts, per day and overall, in a single scan."""
    return estimate_audience(read_table(spark, data_root, "page_views"))


def approx_engagement_quartiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the approximate quartiles and interquartile range of each engagement metric."""
    return compute_approx_quartiles(
        deduplicate_views(
            read_table(spark, data_root, "page_views"), *ENGAGEMENT_METRICS
        ),
        ENGAGEMENT_METRICS,
    )


def approx_most_read(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the top 100 pages by approximate view count (about 1% error)."""
    return estimate_most_viewed(read_table(spark, data_root, "page_views"))
