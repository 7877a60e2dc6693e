"""Helpers for shuffling reads by reader: compact hash keys for the long ``user_id``, and skew detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from nextread.operators.ordering import compute_skew_threshold


def find_hot_readers(reads: DataFrame) -> DataFrame | None:
    """Return potentially skewed ``user_id`` values in the materialized reads (with duplicates), or None."""
    n_reads, max_history_size = reads.agg(count("*"), F.max("read_no")).first()
    skew_threshold = compute_skew_threshold(reads.sparkSession, n_reads)
    return (
        reads.where(col("read_no") > skew_threshold).select("user_id")
        if (max_history_size or 0) > skew_threshold
        else None
    )


def repartition_by_reader(reads: DataFrame) -> DataFrame:
    """Repartition materialized reads by reader, unless skewed, so per-reader aggregations share one shuffle."""
    return reads.repartition("user_id") if find_hot_readers(reads) is None else reads


def short_id() -> Column:
    """Hash ``user_id`` to an 8-byte shuffle key. Callers must handle collisions; see ``find_short_id_collisions``."""
    return xxhash64("user_id")


def find_short_id_collisions(readers: DataFrame) -> DataFrame:
    """Return each ``user_id`` whose ``short_id`` collides with another's. ``readers`` must be deduplicated."""
    collisions = (
        readers.groupBy(short_id().alias("short_id")).count().where("count > 1")
    )
    return readers.select("user_id").join(
        broadcast(collisions), short_id() == col("short_id"), "left_semi"
    )
