"""Responses to recommendation requests, each of which may set its own result limit and minimum score.

A response has one header row plus one line per article, so row size does not grow with the number of results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bround, coalesce, date_format

from nextread.functions.times import DATE_FORMAT, TIME_FORMAT
from nextread.operators.recommend import (
    DEFAULT_TOP_K,
    Recommender,
    collect_in_rank_order,
)

# Defaults for parameters that a request leaves null.
REQUEST_DEFAULTS = {"max_results": DEFAULT_TOP_K, "min_score": 0.3}
SCORE_DECIMALS = 2
HEADER_SCHEMA = "request_id bigint, user_id string, model_version string, cold_start boolean, best_score double"
LINE_SCHEMA = """
    request_id bigint, place int, user_id string, page_id string, score double, cold_start boolean,
    title string, url string, issued_date string, issued_time string
"""


def response_lines(requests: DataFrame, recommender: Recommender) -> DataFrame:
    """Return one row per request and recommended article. ``request_id`` must be unique in ``requests``."""
    requests_with_defaults = requests.select(
        "request_id", "user_id", *REQUEST_DEFAULTS
    ).fillna(REQUEST_DEFAULTS)
    return recommender.fulfil(requests_with_defaults).select(
        "request_id",
        "place",
        "user_id",
        "page_id",
        bround("score", SCORE_DECIMALS).alias("score"),
        "cold_start",
        "title",
        "url",
        date_format("issued_at", DATE_FORMAT).alias("issued_date"),
        date_format("issued_at", TIME_FORMAT).alias("issued_time"),
    )


def build_response_headers(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one header per request, even if it has no lines. ``requests`` must include the serving ``model_version``."""
    first_lines = lines.where("place = 1").selectExpr(
        "request_id", "cold_start", "score AS best_score"
    )
    headers = requests.select("request_id", "user_id", "model_version").join(
        first_lines, "request_id", "left"
    )
    return headers.fillna({"cold_start": False})


def build_response_summaries(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the recommended ``page_ids`` to each header, in rank order."""
    pages = lines.groupBy("request_id").agg(
        collect_in_rank_order("page_id").alias("page_ids")
    )
    page_ids = coalesce("page_ids", array()).alias("page_ids")
    return headers.join(pages, "request_id", "left").select(
        "request_id", "user_id", "model_version", page_ids, "cold_start", "best_score"
    )
