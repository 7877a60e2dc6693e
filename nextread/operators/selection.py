"""Feature selection by pairwise correlation or by univariate ANOVA against the target."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc_nulls_last,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from nextread.columns import MODEL_INPUTS, as_doubles
from nextread.operators.statistics import unpivot_columns, add_missing_column_rows
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import create_small_dataframe

register_pickle_by_value(__name__)

METHODS = ("correlation", "univariate")
MAX_CORRELATION = 0.9
DEFAULT_N_BEST = 10
PAIR_SUMS = ("n", "xy", "x", "xx", "min_x", "max_x", "y", "yy", "min_y", "max_y")


def compute_pairwise_correlations(
    df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    threshold: float = MAX_CORRELATION,
) -> DataFrame:
    """Compute the absolute Pearson correlation of each feature pair over the rows where neither is missing.

    ``second_dropped`` is true if the second feature's correlation with any earlier feature exceeds ``threshold``.
    """
    pairs = list(enumerate(combinations(features, 2)))
    numeric_df = df.select(*as_doubles(features))
    # Mean-centre the values to avoid losing precision when a mean is large.
    centres = np.array(numeric_df.agg(*map(avg, features)).fillna(0.0).first())
    n, x, y = F.sum("n"), F.sum("x"), F.sum("y")
    scaled_variance_product = (n * F.sum("xx") - x * x) * (n * F.sum("yy") - y * y)
    correlation = try_divide(n * F.sum("xy") - x * y, sqrt(scaled_variance_product))
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_non_constant = (F.min("min_x") < F.max("max_x")) & (
        F.min("min_y") < F.max("max_y")
    )
    correlations = (
        numeric_df.mapInArrow(
            partial(_compute_pair_sums, centres),
            f"pair_no int, {', '.join(f'{name} double' for name in PAIR_SUMS)}",
        )
        .groupBy("pair_no")
        .agg(
            n.cast("bigint").alias("n_rows"),
            when(both_non_constant, least(F.abs(correlation), lit(1.0))).alias(
                "abs_correlation"
            ),
        )
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        [(pair_no, *pair) for pair_no, pair in pairs],
        "pair_no int, first_feature string, second_feature string",
    )
    max_correlation = F.max("abs_correlation").over(
        Window.partitionBy("second_feature")
    )
    return (
        pairs_df.join(broadcast(correlations), "pair_no", "left")
        .withColumn("second_dropped", max_correlation > threshold)
        .fillna({"n_rows": 0, "second_dropped": False})
        .drop("pair_no")
    )


def rank_features_by_anova(
    df: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
    label: str = "target",
    n_best: int = DEFAULT_N_BEST,
) -> DataFrame:
    """Rank features by one-way ANOVA F-statistic, treating each label value as a class and null features as 0."""
    class_stats = (
        unpivot_columns(
            df.fillna(0, list(features)).fillna(False, list(features)),
            features,
            keep=[label],
        )
        .groupBy("column_name", label)
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            when(F.min("value") < F.max("value"), var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    n = col("n")
    mean = col("mean")
    n_classes = count("*")
    feature_window = Window.partitionBy("column_name")
    mean_square_between = try_divide(
        F.sum(n * (mean - col("overall_mean")) ** 2), n_classes - 1
    )
    mean_square_within = try_divide(F.sum(n * col("variance")), F.sum(n) - n_classes)
    statistics = (
        class_stats.withColumn(
            "overall_mean",
            F.sum(n * mean).over(feature_window) / F.sum(n).over(feature_window),
        )
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_values"),
            try_divide(mean_square_between, mean_square_within).alias("f_value"),
        )
    )
    rank = row_number().over(Window.orderBy(desc_nulls_last("f_value"), "column_name"))
    return (
        add_missing_column_rows(statistics, features)
        .select(col("column_name").alias("feature"), "f_value", rank.alias("place"))
        .withColumn("selected", col("place") <= n_best)
    )


def select_features(
    df: DataFrame,
    method: str,
    features: Sequence[str] = MODEL_INPUTS,
    label: str = "target",
    threshold: float = MAX_CORRELATION,
    n_best: int = DEFAULT_N_BEST,
) -> tuple[DataFrame, DataFrame]:
    """Return the report (one row per feature or pair) and ``df`` with only the selected features and the label."""
    if method == "correlation":
        report = compute_pairwise_correlations(df, features, threshold)
        report_rows = report.collect()
        dropped = {row.second_feature for row in report_rows if row.second_dropped}
    elif method == "univariate":
        report = rank_features_by_anova(df, features, label, n_best)
        report_rows = report.collect()
        dropped = {row.feature for row in report_rows if not row.selected}
    else:
        raise ValueError(
            f"unknown selection method {method!r}; choose from {', '.join(METHODS)}"
        )
    selected = [name for name in features if name not in dropped]
    return create_small_dataframe(
        df.sparkSession, report_rows, report.schema
    ), df.select(*selected, label)


def _compute_pair_sums(
    centres: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of ``PAIR_SUMS`` per batch and column pair, using matrix products with nulls masked out."""
    x_idx, y_idx = np.triu_indices(len(centres), 1)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        mask = is_present.astype(np.float64)
        centred = np.nan_to_num(values - centres[:, None])
        min_values, max_values = (
            np.array(
                [
                    ufunc.reduce(values[:, row_mask], axis=1, initial=initial)
                    for row_mask in is_present
                ]
            ).T
            for ufunc, initial in ((np.fmin, np.inf), (np.fmax, -np.inf))
        )
        x_stats = [centred @ mask.T, centred**2 @ mask.T, min_values, max_values]
        matrices = [
            mask @ mask.T,
            centred @ centred.T,
            *x_stats,
            *(matrix.T for matrix in x_stats),
        ]
        sums = {
            name: matrix[x_idx, y_idx]
            for name, matrix in zip(PAIR_SUMS, matrices, strict=True)
        }
        yield pa.record_batch(
            {"pair_no": np.arange(len(x_idx), dtype=np.int32), **sums}
        )
