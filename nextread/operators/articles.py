"""Article catalogue transformations: timestamp parsing and category extraction from URLs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_seconds

from nextread.functions.times import parse_instant
from nextread.functions.urls import (
    UrlLayout,
    get_path_segment,
    extract_location,
    extract_theme,
    extract_url_section,
)
from nextread.operators.ordering import nulls_last, get_top_n


def deduplicate_articles(articles: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``page_id`` and the given columns once per article. Rows with the same page are treated as duplicates."""
    valid_articles = articles.where("page IS NOT NULL").select(
        col("page").alias("page_id"), *columns
    )
    return valid_articles.dropDuplicates(["page_id"])


def parse_catalogue(
    articles: DataFrame, layout: UrlLayout = UrlLayout(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per article with its URL, title, parsed timestamps, state, region, themes and ``keep`` columns."""
    section = col("section")
    location = col("location")
    theme = col("theme")
    return (
        deduplicate_articles(articles, "url", "title", "issued", "modified", *keep)
        .withColumn("section", extract_url_section(col("url"), layout))
        .withColumns(
            {"location": extract_location(section), "theme": extract_theme(section)}
        )
        .select(
            "page_id",
            "url",
            "title",
            parse_instant(col("issued")).alias("issued_at"),
            parse_instant(col("modified")).alias("modified_at"),
            get_path_segment(location, 0).alias("local_state"),
            get_path_segment(location, 1).alias("local_region"),
            get_path_segment(theme, 0).alias("theme_main"),
            get_path_segment(theme, 1).alias("theme_sub"),
            *keep,
        )
    )


def filter_read_articles(catalogue: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the articles that occur in ``reads``. Join keys are deduplicated first to avoid skew on popular pages."""
    return catalogue.join(reads.select("page_id").distinct(), "page_id", "left_semi")


def filter_viewed_articles(articles: DataFrame, views: DataFrame) -> DataFrame:
    """Return the raw articles that occur in ``views``. Filtering early scans a large catalogue without shuffling it."""
    return articles.join(
        views.select(col("page_id").alias("page")).distinct(), "page", "left_semi"
    )


def newest_first() -> list[Column]:
    """Return ascending sort keys that put the latest publication first and nulls last, with ties broken by page ID."""
    return [*nulls_last(-unix_seconds("issued_at")), col("page_id")]


def get_latest_articles(catalogue: DataFrame, limit: int) -> DataFrame:
    """Return the most recently published articles, with their rank in ``place``."""
    return get_top_n(catalogue, newest_first(), limit)
