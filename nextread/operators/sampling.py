"""Deterministic sampling of readers.

Each reader's sampling key is a seeded hash of the ID, and the readers with the lowest keys are selected. The sample
is independent of row order and partitioning, and includes either all of a reader's rows or none.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

DEFAULT_SEED = 42
# Sampling keys are bucketed by their leading bits, which caps the histogram at 65,536 rows.
BUCKET_BITS = 16


def sample_by_rate(df: DataFrame, rate: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all rows for an exact fraction ``rate`` of the distinct readers, rounding the count half to even."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the sample rate must lie between 0 and 1, not {rate}")
    if rate == 1:
        return df
    buckets, cumulative_counts = _compute_sampling_histogram(df, seed)
    return _filter_by_lowest_keys(
        df,
        seed,
        round(Fraction(str(rate)) * int(cumulative_counts[-1])),
        buckets,
        cumulative_counts,
    )


def sample_by_count(
    df: DataFrame, n_readers: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for exactly ``n_readers`` distinct readers, or for every reader if there are fewer."""
    if n_readers < 0:
        raise ValueError(
            f"the number of readers must not be negative, but is {n_readers}"
        )
    buckets, cumulative_counts = _compute_sampling_histogram(df, seed)
    return _filter_by_lowest_keys(
        df, seed, min(n_readers, int(cumulative_counts[-1])), buckets, cumulative_counts
    )


def _build_sampling_key(seed: int) -> Column:
    return struct(xxhash64(lit(seed), "user_id").alias("draw"), col("user_id"))


def _assign_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    sampling_keys = (
        df.select("user_id")
        .dropna()
        .distinct()
        .select(_build_sampling_key(seed).alias("lot"))
    )
    return sampling_keys.withColumn("bucket", shiftright("lot.draw", 64 - BUCKET_BITS))


def _compute_sampling_histogram(
    df: DataFrame, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets and the cumulative reader count before each one, followed by the total."""
    counts = (
        _assign_sampling_keys(df, seed)
        .groupBy("bucket")
        .count()
        .toArrow()
        .sort_by("bucket")
    )
    return counts["bucket"].to_numpy(), np.concatenate(
        [[0], counts["count"].to_numpy().cumsum()]
    )


def _filter_by_lowest_keys(
    df: DataFrame,
    seed: int,
    n_readers: int,
    buckets: np.ndarray,
    cumulative_counts: np.ndarray,
) -> DataFrame:
    """Find the cutoff key within its bucket and keep the rows at or below it. The filter needs no shuffle."""
    if n_readers == 0:
        return df.limit(0)
    bucket_idx = int(cumulative_counts.searchsorted(n_readers)) - 1
    bucket_keys = _assign_sampling_keys(df, seed).where(
        col("bucket") == int(buckets[bucket_idx])
    )
    cutoff_key = (
        bucket_keys.orderBy("lot")
        .limit(n_readers - int(cumulative_counts[bucket_idx]))
        .agg(F.max("lot"))
    )
    return df.where(
        col("user_id").isNotNull() & (_build_sampling_key(seed) <= cutoff_key.scalar())
    )
