"""Skew-resistant window operations that never sort a large group in a single task.

A window partitioned by reader sends all of a crawler's views to one core. This module range-partitions
such groups into slices by sort key and runs the windows per slice. Each slice ends at a known boundary
row, which supplies the lag value for the next slice, and running totals carry over through per-slice
sums. Small groups form a single slice, so without skew this reduces to a plain window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from nextread.sources.scratch import materialize

MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
# These two cap the sample at about 400,000 rows and the broadcast at about 20,000 boundaries, at any data size.
MAX_SLICES = 20_000
DRAWS_PER_SLICE = 20
# For rank limits up to this threshold, Spark drops rows beyond the limit before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def nulls_last(value: Column) -> list[Column]:
    """Return ascending sort keys that order by ``value`` with nulls last."""
    return [value.isNull(), value]


def compute_skew_threshold(spark: SparkSession, n_rows: int) -> float:
    """Return how many of ``n_rows`` a single group can hold before its task becomes a straggler."""
    n_slices = min(
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    return max(n_rows / n_slices, MIN_SLICE_ROWS)


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    weight: Column | None = None,
    previous: Column | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add a running total and/or lag value within each group, ordered by the ascending sort keys ``order_by``.

    With ``weight``, the ``preceding`` column is its sum over all earlier rows; a weight of 1 gives a 0-based
    row number. With ``previous``, the ``previous`` column is that value lagged by one row. ``order_by`` must be
    unique within a group, except for exact duplicates, which ``drop_copies`` removes in the same shuffle.
    ``df`` is scanned several times, so it should be a materialized table or a cheap projection of one.
    """
    sort_key = struct(
        *(key.alias(f"key_{index}") for index, key in enumerate(order_by))
    )
    group_key = struct(*keys) if keys else lit(0)
    bounds, max_bounds, has_duplicate_skew = _sample_slice_boundaries(
        df, group_key, sort_key, previous
    )
    if drop_copies and has_duplicate_skew:
        # Range boundaries cannot split identical rows, so deduplicate them map-side before the window shuffle.
        return with_sequence(
            materialize(df.distinct(), "distinct"),
            keys,
            order_by,
            weight=weight,
            previous=previous,
        )

    sliced = (
        _assign_slices(df, group_key, sort_key, bounds, max_bounds)
        if max_bounds
        else df
    )
    slice_keys = [*keys, "_slice"] if max_bounds else list(keys)
    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    result, added_columns = sliced, []
    if previous is not None:
        value = lag(previous).over(window)
        if max_bounds:
            value = when(
                row_number().over(window) == 1, col("_before_slice")
            ).otherwise(value)
        result = result.withColumn("previous", value)
        added_columns.append("previous")
    if drop_copies:
        result = result.withColumn(
            "_is_copy", lag(sort_key).over(window).eqNullSafe(sort_key)
        ).where("NOT _is_copy")
    if weight is not None:
        result = result.withColumn("preceding", _sum_preceding(weight, window))
        if max_bounds:
            result = _add_slice_offsets(
                result, sliced, weight, order_by if drop_copies else []
            )
        added_columns.insert(0, "preceding")
    return result.select(*df.columns, *added_columns)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. See ``with_sequence``."""
    numbered = with_sequence(df, keys, order_by, weight=lit(1))
    return numbered.withColumn("place", col("preceding") + 1).drop("preceding")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ascending sort keys, with a 1-based rank in ``place``."""
    if limit > (
        int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)) if keys else MIN_SLICE_ROWS
    ):
        ranked = with_row_number(materialize(df, "ranking"), keys, order_by)
    else:
        candidates = df if keys else df.orderBy(*order_by).limit(max(limit, 0))
        ranked = candidates.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    return ranked.where(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def get_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall by ascending sort keys, with a 1-based rank in ``place``."""
    return get_top_n_per_group(df, [], order_by, limit)


def _sum_preceding(weight: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _sample_slice_boundaries(
    df: DataFrame, group_key: Column, sort_key: Column, previous: Column | None
) -> tuple[DataFrame | None, int, bool]:
    """Return slice boundaries for large groups, their maximum count per group, and whether duplicates fill a slice.

    The boundaries are quantiles of a random sample. They affect only load balancing, not the result.
    """
    n_rows = df.count()
    rows_per_slice = compute_skew_threshold(df.sparkSession, n_rows)
    if n_rows <= rows_per_slice:
        return None, 0, False
    row = struct(
        sort_key.alias("sort_key"),
        (lit(0) if previous is None else previous).alias("value"),
    )
    bounds = (
        df.sample(fraction=DRAWS_PER_SLICE / rows_per_slice, seed=0)
        .groupBy(group_key.alias("_group"))
        .agg(sort_array(collect_set(row)).alias("draws"), count("*").alias("n_draws"))
        .where(col("n_draws") > DRAWS_PER_SLICE)
        .selectExpr(
            "_group",
            "monotonically_increasing_id() AS _cut_group",
            f"filter(draws, (draw, at) -> (at + 1) % {DRAWS_PER_SLICE} = 0) AS _cuts",
            f"n_draws - size(draws) >= {DRAWS_PER_SLICE} AS _has_hot_copies",
        )
    )
    # Collect the boundaries so that later scans and task retries all assign the same slices.
    arrow_bounds = bounds.toArrow()
    max_bounds = max(map(len, arrow_bounds["_cuts"]), default=0)
    bounds_df = (
        df.sparkSession.createDataFrame(arrow_bounds, bounds.schema)
        if max_bounds
        else None
    )
    return bounds_df, max_bounds, any(arrow_bounds["_has_hot_copies"].to_pylist())


def _assign_slices(
    df: DataFrame,
    group_key: Column,
    sort_key: Column,
    bounds: DataFrame,
    max_bounds: int,
) -> DataFrame:
    """Assign each row's ``_slice`` by binary search over its group's boundaries; it is null in unsplit groups."""
    has_bounds = col("_cuts").isNotNull()
    sliced = (
        df.withColumn("_group", group_key)
        .join(broadcast(bounds), "_group", "left")
        .withColumns(
            {"_sort_key": when(has_bounds, sort_key), "_slice": when(has_bounds, 0)}
        )
    )
    for step in (1 << bit for bit in reversed(range(max_bounds.bit_length()))):
        exceeds_bound = f"get(_cuts, _slice + {step - 1}).sort_key < _sort_key"
        sliced = sliced.withColumn(
            "_slice", expr(f"if({exceeds_bound}, _slice + {step}, _slice)")
        )
    return sliced.select(
        *df.columns,
        "_cut_group",
        "_slice",
        expr("get(_cuts, _slice - 1).value AS _before_slice"),
    )


def _add_slice_offsets(
    df: DataFrame, sliced: DataFrame, weight: Column, dedup_keys: Sequence[Column]
) -> DataFrame:
    """Add the total weight of the group's earlier slices to ``preceding``. Duplicates on ``dedup_keys`` count once."""
    keys = ["_cut_group", "_slice"]
    weights = sliced.where("_cut_group IS NOT NULL").select(
        *keys, weight.alias("_weight"), *dedup_keys
    )
    offset = _sum_preceding(
        F.sum("_weight"), Window.partitionBy("_cut_group").orderBy("_slice")
    )
    offsets = (
        (weights.distinct() if dedup_keys else weights)
        .groupBy(*keys)
        .agg(offset.alias("_offset"))
    )
    running_total = col("preceding") + coalesce("_offset", lit(0))
    return df.join(broadcast(offsets), keys, "left").withColumn(
        "preceding", running_total
    )
