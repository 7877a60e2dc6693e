"""Operators on the page view log: view sequencing, and engagement metrics per view and per reader.

All functions take the raw log. Rows with the same ``view_id`` are duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from nextread.columns import ENGAGEMENT_METRICS
from nextread.functions.times import hours_between, minutes_between
from nextread.operators.articles import deduplicate_articles
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import nulls_last, with_sequence

# Avoids division by zero when a page has no recorded visits.
VISIT_COUNT_EPSILON = 0.00001
LARGE_HISTORY_SIZE = 8
# Inclusive upper bounds for the composite cold-start rule: history size, page visits, total reading time in ms.
COLD_START_HISTORY_SIZE = 3
COLD_START_PAGE_VISITS = 1
COLD_START_TOTAL_TIME = 600_000


def deduplicate_views(views: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per view with ``view_id`` and the given columns. Only these columns are shuffled."""
    return views.select("view_id", *columns).distinct()


def with_time_since_last_view(
    views: DataFrame, *columns: str, numbered: bool = False
) -> DataFrame:
    """Deduplicate views of known readers and add ``previous_at``, ``hours_since_last`` and ``minutes_since_last``.

    Views are ordered by timestamp (nulls last), then by id. The elapsed time is 0 for a reader's first view and
    for views with no timestamp. If ``numbered`` is set, ``step_no`` is the view's zero-based index per reader.
    """
    viewed_at = col("viewed_at")
    previous_at = col("previous")
    ordered_views = with_sequence(
        views.where("user_id IS NOT NULL").select(
            "view_id", "user_id", "viewed_at", *columns
        ),
        ["user_id"],
        [*nulls_last(viewed_at), col("view_id")],
        weight=lit(1) if numbered else None,
        previous=viewed_at,
        drop_copies=True,
    )
    elapsed_columns = {
        "hours_since_last": coalesce(hours_between(previous_at, viewed_at), lit(0.0)),
        "minutes_since_last": coalesce(minutes_between(previous_at, viewed_at), lit(0)),
    }
    return ordered_views.withColumns(elapsed_columns).withColumnsRenamed(
        {"preceding": "step_no", "previous": "previous_at"}
    )


def total(column: str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def aggregate_reader_engagement(views: DataFrame) -> DataFrame:
    """Aggregate engagement metrics and time between views into per-reader means, sums and maxima."""
    return (
        with_time_since_last_view(views, *ENGAGEMENT_METRICS)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_views"),
            avg("time_on_page").alias("mean_time"),
            total("time_on_page").alias("sum_time"),
            F.max("time_on_page").alias("max_time"),
            avg("number_of_clicks").alias("mean_clicks"),
            total("number_of_clicks").alias("sum_clicks"),
            F.max("number_of_clicks").alias("max_clicks"),
            avg("scroll_percentage").alias("mean_scroll"),
            total("scroll_percentage").alias("sum_scroll"),
            avg("page_visits_count").alias("mean_visits"),
            total("page_visits_count").alias("sum_visits"),
            avg("hours_since_last").alias("mean_hours_since_last"),
            F.max("hours_since_last").alias("max_hours_since_last"),
        )
    )


def compute_engagement_ratios(views: DataFrame) -> DataFrame:
    """Return per-view ratios (guarded against division by zero), a large-history flag and the reader's averages."""
    unique_views = deduplicate_views(
        views, "user_id", "history_size", *ENGAGEMENT_METRICS
    )
    reader_averages = (
        deduplicate_views(
            views.where("user_id IS NOT NULL"),
            "user_id",
            "time_on_page",
            "number_of_clicks",
        )
        .groupBy("user_id")
        .agg(
            avg("time_on_page").alias("reader_mean_time"),
            avg("number_of_clicks").alias("reader_mean_clicks"),
        )
    )
    clicks = col("number_of_clicks")
    visits = col("page_visits_count") + VISIT_COUNT_EPSILON
    return join_lookup(unique_views, reader_averages, "user_id").select(
        "view_id",
        "user_id",
        (clicks / visits).alias("clicks_per_visit"),
        (col("time_on_page") / visits).alias("time_per_visit"),
        when(clicks > 0, col("scroll_percentage") / clicks)
        .otherwise(0.0)
        .alias("scroll_per_click"),
        when(col("history_size") > LARGE_HISTORY_SIZE, 1)
        .otherwise(0)
        .alias("large_history"),
        "reader_mean_time",
        "reader_mean_clicks",
    )


def flag_composite_cold_start(views: DataFrame) -> DataFrame:
    """Flag views with a short history, a first visit to the page or a low total reading time as cold start."""
    identified_views = views.where("user_id IS NOT NULL")
    reader_totals = (
        deduplicate_views(identified_views, "user_id", "time_on_page")
        .groupBy("user_id")
        .agg(total("time_on_page").alias("reader_total_time"))
    )
    is_cold_start = (
        coalesce(col("history_size") <= COLD_START_HISTORY_SIZE, lit(False))
        | (coalesce("page_visits_count", lit(0)) <= COLD_START_PAGE_VISITS)
        | (col("reader_total_time") <= COLD_START_TOTAL_TIME)
    )
    unique_views = deduplicate_views(
        identified_views, "user_id", "history_size", "page_visits_count"
    )
    return join_lookup(unique_views, reader_totals, "user_id").select(
        "view_id", "user_id", "reader_total_time", is_cold_start.alias("cold_start")
    )


def with_article_details(views: DataFrame, articles: DataFrame) -> DataFrame:
    """Enrich each view with its article's URL, title and caption, keeping views with no matching article."""
    details = deduplicate_articles(articles, "url", "title", "caption").withColumn(
        "known", lit(True)
    )
    return join_lookup(
        deduplicate_views(views, "user_id", "page_id"), details, "page_id"
    ).select(
        "view_id",
        "user_id",
        "page_id",
        col("known").isNotNull().alias("in_catalogue"),
        "url",
        "title",
        "caption",
    )
