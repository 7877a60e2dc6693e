"""Test that sampling and sketch-based approximations stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from nextread.columns import ENGAGEMENT_METRICS
from nextread.operators.sampling import sample_by_count, sample_by_rate
from nextread.queries.evaluation import sample_holdout_readers
from nextread.queries.evaluation_sql import HOLDOUT_GROUND_TRUTH_SQL
from nextread.queries.features import sample_readers
from nextread.queries.profiling import (
    approx_audience_counts,
    approx_engagement_quartiles,
    approx_most_read,
)
from tests.awkward_tables import read_table_rows
from tests.support import rows_of, run_duckdb_query, to_sorted_tuples


def readers(spark, n: int):
    return spark.range(n).select(col("id").cast("string").alias("user_id"))


def read_unique_views(data_root: str) -> list[dict]:
    return list(
        {
            view["view_id"]: view for view in read_table_rows(data_root, "page_views")
        }.values()
    )


@pytest.mark.parametrize(
    ("n", "drawn"), [(0, 0), (5, 0), (15, 2), (25, 2), (200_000, 20_000)]
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, n, drawn):
    assert sample_by_rate(readers(spark, n), 0.1).count() == drawn


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    df = readers(spark, 2_000)
    sample = to_sorted_tuples(sample_by_rate(df, 0.1))
    assert (
        to_sorted_tuples(
            sample_by_rate(df.union(df.limit(500)).repartition(5), 0.1).distinct()
        )
        == sample
    )
    assert to_sorted_tuples(sample_by_rate(df, 0.1, seed=1)) != sample
    assert 70 < sum(int(user_id) < 1_000 for (user_id,) in sample) < 130


def test_sampling_caps_at_population_size_and_rejects_invalid_rate(spark):
    df = readers(spark, 9)
    assert sample_by_rate(df, 1).count() == sample_by_count(df, 100).count() == 9
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_by_rate(df, 1.5)


def test_sampled_readers_keep_complete_records(spark, data_root):
    histories = {
        row["user_id"]: row for row in read_table_rows(data_root, "reader_histories")
    }
    sample = rows_of(sample_readers(spark, data_root))
    assert len(sample) == round(len(histories) / 10)
    assert all(row.items() <= histories[row["user_id"]].items() for row in sample)

    ground_truth = {
        row["user_id"]: row["true_pages"]
        for row in run_duckdb_query(data_root, HOLDOUT_GROUND_TRUTH_SQL)
    }
    holdout_sample = dict(to_sorted_tuples(sample_holdout_readers(spark, data_root)))
    assert len(holdout_sample) == min(5, len(ground_truth))
    assert all(
        ground_truth[user_id] == pages for user_id, pages in holdout_sample.items()
    )


@pytest.mark.parametrize("root", ["medium_root", "awkward_root", "empty_root"])
def test_approx_audience_counts_within_tolerance(spark, request, root):
    data_root = request.getfixturevalue(root)
    views_by_period = {"all": read_unique_views(data_root)}
    for view in views_by_period["all"]:
        if view["viewed_at"]:
            views_by_period.setdefault(str(view["viewed_at"].date()), []).append(view)
    estimates = to_sorted_tuples(approx_audience_counts(spark, data_root))
    assert [period for period, *_ in estimates] == sorted(views_by_period)
    for period, *counts in estimates:
        for column, estimate in zip(("user_id", "page_id"), counts, strict=True):
            assert estimate == pytest.approx(
                len({view[column] for view in views_by_period[period]} - {None}),
                rel=0.03,
            )


def test_approx_quartiles_within_tolerance(spark, data_root):
    estimates = to_sorted_tuples(approx_engagement_quartiles(spark, data_root))
    assert [metric for metric, *_ in estimates] == sorted(ENGAGEMENT_METRICS)
    for metric, n, *quartiles, iqr in estimates:
        values = np.sort(
            [
                view[metric]
                for view in read_unique_views(data_root)
                if view[metric] is not None
            ]
        )
        assert n == len(values)
        if not n:
            assert {*quartiles, iqr} == {None}
            continue
        assert iqr == quartiles[2] - quartiles[0]
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - quantile * n).min()
                <= 0.001 * n + 1
            )


@pytest.mark.parametrize("root", ["medium_root", "awkward_root", "empty_root"])
def test_approx_most_read_within_tolerance(spark, request, root):
    data_root = request.getfixturevalue(root)
    counts = Counter(
        view["page_id"]
        for view in read_unique_views(data_root)
        if view["page_id"] is not None
    )
    top_pages = to_sorted_tuples(approx_most_read(spark, data_root))
    assert [rank for rank, _, _ in top_pages] == list(
        range(1, min(100, len(counts)) + 1)
    )
    assert top_pages == sorted(top_pages, key=lambda row: (-row[2], row[1]))
    exact_top_counts = {page: counts.pop(page) for _, page, _ in top_pages}
    assert all(
        estimate == pytest.approx(exact_top_counts[page], rel=0.03)
        for _, page, estimate in top_pages
    )
    assert max(counts.values(), default=0) <= 1.1 * min(
        exact_top_counts.values(), default=0
    )
