"""Unread articles per reader, derived from views without an intermediate table of all unread pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from nextread.operators.articles import newest_first
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import with_row_number
from nextread.sources.scratch import materialize

PAGES_PER_BUCKET = 1_000


def get_candidate_ranks(
    read_ranks: DataFrame, keys: Sequence[str], top_k: int
) -> DataFrame:
    """Return distinct candidate ranks per reader, guaranteed to include the first ``top_k`` unread ranks.

    Each of those is at most ``top_k`` positions after the start of the list or after a rank that was read.
    ``is_read`` flags the ranks that were read. ``read_ranks`` must contain a sentinel row for every reader,
    with a null ``place`` marking the start of the list.
    """
    offset = col("step")
    return (
        read_ranks.withColumn("step", explode(sequence(lit(0), lit(max(top_k, 0)))))
        .withColumn("place", coalesce("place", lit(0)) + offset)
        .where(col("place") > 0)
        .groupBy(*keys, "place")
        .agg(bool_or(offset == 0).alias("is_read"))
    )


def summarize_unread_articles(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each reader's read and unread article counts and newest unread article."""
    page_dates = materialize(catalogue.select("page_id", "issued_at"), "dated-pages")
    ranked_pages = materialize(
        with_row_number(page_dates, [], newest_first()).select("page_id", "place"),
        "ranked-pages",
    )
    viewed_pages = views.select("user_id", "page_id").where("user_id IS NOT NULL")
    read_ranks = join_lookup(
        viewed_pages, ranked_pages, "page_id", "inner"
    ).unionByName(viewed_pages.select("user_id"), allowMissingColumns=True)
    reader_stats = (
        get_candidate_ranks(read_ranks, ["user_id"], 1)
        .groupBy("user_id")
        .agg(
            count_if("is_read").alias("n_read"),
            F.min(when(~col("is_read"), col("place"))).alias("place"),
        )
    )
    return join_lookup(reader_stats, ranked_pages, "place").select(
        "user_id",
        "n_read",
        (page_dates.agg(count("*")).scalar() - col("n_read")).alias("n_unread"),
        col("page_id").alias("newest_unread"),
    )


def get_unread_articles(
    user_id: str, views: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return all articles that the given reader has not viewed."""
    viewed_pages = views.where(col("user_id") == user_id).select("page_id").distinct()
    return catalogue.join(viewed_pages, "page_id", "left_anti").select(
        lit(user_id).alias("user_id"), "page_id"
    )


def get_unread_pairs(
    views: DataFrame, catalogue: DataFrame, readers: DataFrame | None = None
) -> DataFrame:
    """Return every unread (``user_id``, ``page_id``) pair for ``readers``, defaulting to all readers with views.

    The result is nearly a cross join of readers and articles, so pass ``readers`` where possible. The
    catalogue is hash-bucketed and each reader is joined to every bucket, which distributes the work evenly
    and defers exploding the pairs until after the last shuffle.
    """
    n_buckets = catalogue.count() // PAGES_PER_BUCKET + 1
    bucket = pmod(F.hash("page_id"), lit(n_buckets)).alias("shelf")
    pages_by_bucket = catalogue.groupBy(bucket).agg(
        collect_set("page_id").alias("pages")
    )
    matched_views = join_lookup(views, catalogue.select("page_id"), "page_id", "inner")
    viewed_by_bucket = matched_views.groupBy("user_id", bucket).agg(
        collect_set("page_id").alias("viewed")
    )
    reader_buckets = (
        (views if readers is None else readers)
        .select("user_id")
        .dropna()
        .distinct()
        .withColumn("shelf", explode(sequence(lit(0), lit(n_buckets - 1))))
        .join(viewed_by_bucket, ["user_id", "shelf"], "left")
    )
    unread_pages = array_except("pages", coalesce("viewed", array()))
    return join_lookup(reader_buckets, pages_by_bucket, "shelf", "inner").select(
        "user_id", explode(unread_pages).alias("page_id")
    )
