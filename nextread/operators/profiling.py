"""Profiling of the raw tables: data quality checks and reading activity statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    date_trunc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    stddev_samp,
    struct,
    to_date,
    try_divide,
)

from nextread.columns import TEXT_FIELDS
from nextread.functions.times import DATE_FORMAT
from nextread.operators.articles import deduplicate_articles
from nextread.operators.joins import join_lookup
from nextread.operators.popularity import build_hll_sketch
from nextread.operators.views import deduplicate_views

# Engagement metrics compared across user types, as short name -> source column.
COMPARED_MEASURES = {
    "clicks": "number_of_clicks",
    "time": "time_on_page",
    "scroll": "scroll_percentage",
}


def find_duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Return the values of ``key`` that appear in more than one row."""
    counts = df.groupBy(col(key).alias("key_value")).agg(count("*").alias("n_rows"))
    return counts.where(col("n_rows") > 1).select(
        lit(table).alias("source_table"), "key_value", "n_rows"
    )


def count_column_matches(
    df: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Count the rows where two columns match and where they do not. Nulls count as mismatches."""
    is_equal = coalesce(col(left_column) == col(right_column), lit(False))
    return df.groupBy(is_equal.alias("is_equal")).agg(count("*").alias("n_rows"))


def summarize_history_sizes(histories: DataFrame) -> DataFrame:
    """Count readers per declared history size, including the reader with the smallest ID as an example."""
    with_size = histories.where("history_size IS NOT NULL")
    counts = with_size.groupBy("history_size").agg(
        count_distinct("user_id").alias("n_readers")
    )
    # Aggregate separately from the distinct count so each task shuffles only one long history per size.
    example = min_by(struct("user_id", "user_type", "history"), "user_id").alias(
        "example"
    )
    return counts.join(
        with_size.groupBy("history_size").agg(example), "history_size"
    ).select(*counts.columns, "example.*")


def compute_null_ratios(views: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute the null ratio of each view column and joined article text field, shuffling flags instead of values."""

    def build_null_flags(columns) -> list:
        return [col(name).isNull().alias(f"no_{name}") for name in columns]

    flags = join_lookup(
        deduplicate_views(views, "page_id", *build_null_flags(views.columns)),
        deduplicate_articles(articles, *build_null_flags(TEXT_FIELDS)),
        "page_id",
    ).fillna(True)
    columns = [*views.columns, *TEXT_FIELDS]
    counts = flags.agg(
        count("*").alias("n_views"),
        *(count_if(f"no_{name}").alias(name) for name in columns),
    )
    return counts.unpivot("n_views", columns, "column_name", "n_nulls").select(
        "column_name", "n_nulls", try_divide("n_nulls", "n_views").alias("null_ratio")
    )


def count_daily_views(views: DataFrame) -> DataFrame:
    """Count views per calendar day by event time, regardless of arrival time."""
    view_dates = deduplicate_views(
        views.where("viewed_at IS NOT NULL"), to_date("viewed_at").alias("view_date")
    )
    return view_dates.groupBy("view_date").agg(count("*").alias("n_views"))


def count_views_by_hour_and_weekday(views: DataFrame) -> DataFrame:
    """Count views with a ``page_id`` by hour of day and by weekday, rolling both up from hourly counts."""
    valid_views = views.where("viewed_at IS NOT NULL AND page_id IS NOT NULL")
    hourly_counts = (
        deduplicate_views(valid_views, date_trunc("hour", "viewed_at").alias("start"))
        .groupBy("start")
        .count()
    )
    return (
        hourly_counts.withColumns(
            {
                "hour": date_format("start", "HH"),
                "weekday": date_format("start", "EEEE"),
            }
        )
        .unpivot("count", ["hour", "weekday"], "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(F.sum("count").alias("n_views"))
    )


def summarize_engagement_by_user_type(views: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of clicks, time on page and scroll depth per user type."""
    aggregations = (
        agg_func(column).alias(f"{prefix}_{name}")
        for name, column in COMPARED_MEASURES.items()
        for prefix, agg_func in (("mean", avg), ("std", stddev_samp))
    )
    valid_views = deduplicate_views(
        views.where("user_type IS NOT NULL"), "user_type", *COMPARED_MEASURES.values()
    )
    return valid_views.groupBy("user_type").agg(
        count("*").alias("n_views"), *aggregations
    )


def estimate_audience(views: DataFrame) -> DataFrame:
    """Estimate distinct readers and pages per day and overall (``all``) by merging daily HLL sketches."""
    daily_sketches = views.groupBy(to_date("viewed_at").alias("day")).agg(
        build_hll_sketch("user_id").alias("n_readers"),
        build_hll_sketch("page_id").alias("n_pages"),
    )
    spans = array_compact(array(date_format("day", DATE_FORMAT), lit("all")))
    # Emit the overall row even when there are no views.
    overall_row = views.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("span")
    )
    return (
        daily_sketches.withColumn("span", explode(spans))
        .unionByName(overall_row, allowMissingColumns=True)
        .groupBy("span")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("n_readers", "n_pages")
            )
        )
    )
