"""Deduplication and joins that affect few keys of a wide table and avoid shuffling the remaining rows.

Rows are split by key hash. False positives from hash collisions are shuffled too and then compared by exact key,
so collisions affect only performance, never correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from nextread.operators.joins import join_lookup
from nextread.sources.scratch import materialize

# Above this many hashes, skip the broadcast and shuffle all rows.
MAX_BROADCAST_HASHES = 1_000_000


def split_by_candidate_keys(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches in ``lookup``. The key types must be identical."""
    return _split_by_key_hashes(
        df, key, lookup.select(xxhash64(key).alias("_key_hash")).distinct()
    )


def split_candidate_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows with a guaranteed unique key and candidate duplicates."""
    counts = df.groupBy(xxhash64(key).alias("_key_hash")).count()
    return _split_by_key_hashes(df, key, counts.where("count > 1").drop("count"))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key of a materialized table. Rows with the same key are treated as duplicates."""
    unique, candidates = split_candidate_duplicates(df, key)
    return unique.unionByName(candidates.dropDuplicates([key]))


def join_sparse_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Apply a left ``join_lookup`` to a materialized table in which few rows are expected to match."""
    lookup = materialize(lookup, "looked-up")
    unmatched, candidates = split_by_candidate_keys(df, lookup, key)
    return join_lookup(candidates, lookup, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def _split_by_key_hashes(
    df: DataFrame, key: str, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hashes = materialize(hashes, "key-hashes")
    n_hashes = hashes.count()
    if not n_hashes:
        return df, df.limit(0)
    if n_hashes > MAX_BROADCAST_HASHES:
        return df.limit(0), df
    condition = xxhash64(key) == col("_key_hash")
    return df.join(broadcast(hashes), condition, "left_anti"), df.join(
        broadcast(hashes), condition, "left_semi"
    )
