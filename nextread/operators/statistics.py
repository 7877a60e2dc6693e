"""Exact quantiles and column summaries, computed without sorting or collecting the values.

Spark's exact ``percentile`` holds all distinct values in one task. This module instead builds a histogram to
locate the bucket containing each target rank, then subdivides only those buckets in the next scan.
Each scan narrows a bucket about 4,000-fold and shuffles only bucket statistics; at most five scans are needed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    least,
    lit,
    log,
    percentile_approx,
    signum,
    stddev_samp,
)

from nextread.columns import as_doubles
from nextread.sources.scratch import create_small_dataframe

QUARTILES = (0.25, 0.5, 0.75)
# Bounds are unknown in the first scan, so it uses log-scale buckets; fewer than 750,000 cover all doubles.
BUCKETS_PER_LOG_UNIT = 256
# Just below the logarithm of the smallest positive double.
LOG_FLOOR = -746
BUCKETS_PER_RANGE = 4_096


@dataclass(frozen=True)
class _Range:
    """A closed interval of a column's values, with the count of values below it."""

    column_name: str
    low: float
    high: float
    n_below: int


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (``column_name``, ``value``) rows, dropping missing values. Booleans are cast to 0 and 1."""
    numeric_df = df.select(*keep, *as_doubles(columns))
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value").dropna(
        subset="value"
    )


def add_missing_column_rows(statistics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count row to ``statistics``, keyed by ``column_name``, for each column that has no values."""
    names_df = create_small_dataframe(
        statistics.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(broadcast(statistics), "column_name", "left").fillna(
        {"n_values": 0}
    )


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles per column (None if it has no values). Scans ``df`` several times."""
    values = unpivot_columns(df, columns)
    signed_log = coalesce(signum("value") * (log(F.abs("value")) - LOG_FLOOR), lit(0.0))
    log_bucket = floor(signed_log * BUCKETS_PER_LOG_UNIT)
    histograms = dict(_collect_bucket_stats(values, "column_name", log_bucket))
    positions = {
        name: [p * (int(h["n"].sum()) - 1) for p in probabilities]
        for name, h in histograms.items()
    }
    ranges = {
        (name, rank): _find_range_for_rank(name, histograms[name], 0, rank)
        for name in histograms
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    while any(interval.low < interval.high for interval in ranges.values()):
        ranges = _narrow_ranges(values, ranges)

    def interpolate(name: str, position: float) -> float:
        lower = ranges[name, math.floor(position)].low
        upper = ranges[name, math.ceil(position)].low
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (position - math.floor(position))
        )

    quantiles = {
        name: [interpolate(name, position) for position in positions[name]]
        for name in positions
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    quartiles = create_small_dataframe(
        df.sparkSession,
        [
            (name, *quantiles)
            for name, quantiles in compute_exact_quantiles(df, columns).items()
        ],
        "column_name string, q1 double, q2 double, q3 double",
    )
    moments = (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        quartiles.join(broadcast(moments), "column_name", "left")
        .fillna({"n_values": 0})
        .select(
            "column_name",
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            "q1",
            "q2",
            "q3",
            "max_value",
        )
    )


def compute_approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles and the IQR in one scan. Each quartile is within ``rank_error`` of its true rank."""
    estimates = percentile_approx("value", QUARTILES, math.ceil(1 / rank_error)).alias(
        "estimates"
    )
    estimates_df = (
        unpivot_columns(df, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n_values"), estimates)
    )
    q1, q2, q3 = (get("estimates", index) for index in range(3))
    return add_missing_column_rows(estimates_df, columns).select(
        "column_name",
        "n_values",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
    )


def compute_histogram(
    df: DataFrame,
    column: str,
    n_bins: int,
    value_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Return the count and lower edge of ``n_bins`` equal-width bins over ``value_range`` (default: min to max).

    Empty bins are included, and the last bin includes the upper bound.
    """
    low, high = value_range or df.agg(F.min(column), F.max(column)).fillna(0).first()
    width = (high - low) / n_bins or 1.0
    bin_no = least(floor((col(column) - low) / width), lit(n_bins - 1))
    counts = (
        df.where(col(column).between(low, high)).groupBy(bin_no.alias("id")).count()
    )
    return (
        df.sparkSession.range(0, n_bins, numPartitions=1)
        .join(broadcast(counts), "id", "left")
        .select(
            col("id").cast("int").alias("bin_no"),
            (low + col("id") * width).alias("lower_edge"),
            coalesce("count", lit(0)).alias("n_values"),
        )
    )


def _collect_bucket_stats(
    values: DataFrame, key: str, bucket: Column
) -> Iterator[tuple[object, pd.DataFrame]]:
    """Collect the count, min and max of each bucket per key, in ascending bucket order."""
    bucket_stats = values.groupBy(key, bucket.alias("bucket")).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    return iter(bucket_stats.toArrow().to_pandas().sort_values("bucket").groupby(key))


def _find_range_for_rank(
    name: str, buckets: pd.DataFrame, n_below: int, rank: int
) -> _Range:
    """Return the range of the bucket containing a zero-based rank, collapsed to one value if the rank is at either end."""
    cumulative_counts = n_below + buckets["n"].cumsum().to_numpy()
    bucket_idx = int(cumulative_counts.searchsorted(rank, side="right"))
    start_rank = int(cumulative_counts[bucket_idx - 1]) if bucket_idx else n_below
    low = float(buckets["low"].iloc[bucket_idx])
    high = float(buckets["high"].iloc[bucket_idx])
    if rank == start_rank:
        high = low
    elif rank == cumulative_counts[bucket_idx] - 1:
        low = high
    return _Range(name, low, high, start_rank)


def _narrow_ranges(
    values: DataFrame, ranges: dict[tuple[str, int], _Range]
) -> dict[tuple[str, int], _Range]:
    """Subdivide every range that still contains multiple distinct values, in a single scan."""
    unresolved = list(
        {interval for interval in ranges.values() if interval.low < interval.high}
    )
    bounds = create_small_dataframe(
        values.sparkSession,
        [
            (range_no, interval.column_name, interval.low, interval.high)
            for range_no, interval in enumerate(unresolved)
        ],
        "range_no int, column_name string, start double, end double",
    )
    value = col("value")
    start = col("start")
    end = col("end")
    in_range = values.join(broadcast(bounds), "column_name").where(
        value.between(start, end)
    )
    bucket = floor((value - start) / (end - start) * BUCKETS_PER_RANGE)
    histograms = {
        unresolved[range_no]: buckets
        for range_no, buckets in _collect_bucket_stats(in_range, "range_no", bucket)
    }
    return {
        (name, rank): (
            _find_range_for_rank(name, histograms[interval], interval.n_below, rank)
            if interval in histograms
            else interval
        )
        for (name, rank), interval in ranges.items()
    }
