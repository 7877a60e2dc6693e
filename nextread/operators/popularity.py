"""Page popularity, overall and per reader, and co-view counts."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    posexplode,
    when,
    xxhash64,
)

from nextread.columns import TEXT_FIELDS
from nextread.functions.lists import listed_ids
from nextread.operators.articles import deduplicate_articles
from nextread.operators.histories import deduplicate_histories
from nextread.operators.ordering import get_top_n_per_group, get_top_n
from nextread.operators.views import deduplicate_views
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import create_small_dataframe

register_pickle_by_value(__name__)

MOST_READ_LIMIT = 10
POPULAR_PAGES_LIMIT = 100
# 2**14 registers estimate distinct counts with a 0.8% standard error, using at most 16 KB.
SKETCH_BITS = 14


def build_hll_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def get_most_viewed(views: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most viewed non-null values of a column, with ``place`` and ``n_views``."""
    deduplicated = deduplicate_views(views.where(col(column).isNotNull()), column)
    return _rank_by_views(
        deduplicated.groupBy(column).agg(count("*").alias("n_views")), column, limit
    )


def estimate_most_viewed(
    views: DataFrame, limit: int = POPULAR_PAGES_LIMIT
) -> DataFrame:
    """Estimate the top pages from HLL sketches of view IDs, which ignore duplicates without shuffling the log."""
    estimate = hll_sketch_estimate(build_hll_sketch("view_id")).alias("n_views")
    return _rank_by_views(
        views.where("page_id IS NOT NULL").groupBy("page_id").agg(estimate),
        "page_id",
        limit,
    )


def get_most_viewed_with_text(
    views: DataFrame, articles: DataFrame, limit: int = MOST_READ_LIMIT
) -> DataFrame:
    """Return the most viewed pages with their text. Articles are filtered to those pages at scan time."""
    top_pages = get_most_viewed(views, "page_id", limit)
    top_rows = top_pages.collect()
    texts = deduplicate_articles(
        articles.where(col("page").isin([row.page_id for row in top_rows])),
        *TEXT_FIELDS
    )
    with_text = create_small_dataframe(
        views.sparkSession, top_rows, top_pages.schema
    ).join(texts, "page_id", "left")
    return with_text.select(*top_pages.columns, *TEXT_FIELDS)


def own_favourites(
    histories: DataFrame, readers: DataFrame, limit: int = MOST_READ_LIMIT
) -> DataFrame:
    """Return each reader's most read pages, breaking ties by first occurrence. ``readers`` must be distinct."""
    reader_histories = deduplicate_histories(histories).join(readers, "user_id")
    counts = (
        reader_histories.select(
            "user_id", posexplode(listed_ids(col("history"))).alias("index", "page_id")
        )
        .groupBy("user_id", "page_id")
        .agg(count("*").alias("n_reads"), F.min("index").alias("first_index"))
    )
    top_pages = get_top_n_per_group(
        counts, ["user_id"], [-col("n_reads"), col("first_index")], limit
    )
    return top_pages.select("user_id", "place", "page_id", "n_reads")


def build_coview_matrix(
    views: DataFrame, n_pages: int = POPULAR_PAGES_LIMIT
) -> DataFrame:
    """For every ordered pair of the most viewed pages, count the readers who viewed both.

    Each reader is encoded as a binary vector over those pages and each task sums its readers' outer products,
    which avoids exploding page pairs per reader.
    """
    pages = [
        row.page_id for row in get_most_viewed(views, "page_id", n_pages).collect()
    ]
    page_index = create_small_dataframe(
        views.sparkSession, enumerate(pages), "page_no int, page_id string"
    )
    # Keep anonymous views as one reader with no pages, so the matrix is emitted even if every user_id is null.
    page_no = when(col("user_id").isNotNull(), col("page_no"))
    readers = (
        views.join(broadcast(page_index), "page_id")
        .groupBy("user_id")
        .agg(collect_set(page_no).alias("pages"))
    )
    partial_counts = readers.select("pages").mapInArrow(
        partial(_count_coviews, pages), "page_a string, page_b string, n_readers bigint"
    )
    return partial_counts.groupBy("page_a", "page_b").agg(
        F.sum("n_readers").alias("n_readers")
    )


def _rank_by_views(counts: DataFrame, column: str, limit: int) -> DataFrame:
    return get_top_n(counts, [-col("n_views"), col(column)], limit).select(
        "place", column, "n_views"
    )


def _count_coviews(
    pages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(pages), len(pages)), np.int64)
    for batch in batches:
        view_matrix = np.zeros((len(batch), len(pages)))
        view_matrix[
            pc.list_parent_indices(batch["pages"]).to_numpy(),
            batch["pages"].flatten().to_numpy(),
        ] = 1
        counts += (view_matrix.T @ view_matrix).astype(np.int64)
    page_ids = pa.array(pages, pa.string())
    idx_a, idx_b = (axis.ravel() for axis in np.indices(counts.shape))
    yield pa.record_batch(
        {
            "page_a": page_ids.take(idx_a),
            "page_b": page_ids.take(idx_b),
            "n_readers": counts.ravel(),
        }
    )
