"""Test that skew-aware operators match their standard equivalents and actually split hot keys."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, spark_partition_id

from nextread.operators.joins import join_lookup
from nextread.operators.ordering import (
    nulls_last,
    get_top_n_per_group,
    get_top_n,
    with_sequence,
)
from nextread.operators.statistics import compute_exact_quantiles
from nextread.sources.scratch import materialize, create_small_dataframe
from nextread.streaming.runner import deduplicate_locally
from tests.support import final_plan

N_ROWS = 150_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a third of the rows share one key, a fifth have a null key, and many have tied or null times."""
    df = spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 2 THEN string(id % 977) END AS key",
        "CASE WHEN id % 7 < 3 THEN 5 WHEN id % 7 < 6 THEN pmod(hash(id), 1000) END AS at",
    )
    return materialize(df, "skewed")


def assert_equal(actual, expected):
    assert actual.exceptAll(expected).count() == 0
    assert actual.count() == expected.count()


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_sequence_matches_window_functions(skewed, keys):
    order = [*nulls_last(col("at")), col("id")]
    window = Window.partitionBy(*keys).orderBy(*order)
    weight = col("id") % 4
    duplicated_df = skewed.union(skewed.where("id < 5000"))
    assert_equal(
        with_sequence(
            duplicated_df,
            keys,
            order,
            weight=weight,
            previous=col("at"),
            drop_copies=True,
        ),
        skewed.select("*", F.sum(weight).over(window) - weight, lag("at").over(window)),
    )


def test_with_sequence_computes_lag_across_slices_without_weight(skewed):
    actual_df = with_sequence(
        skewed.union(skewed),
        ["key"],
        [-col("id")],
        previous=col("id"),
        drop_copies=True,
    )
    assert_equal(
        actual_df,
        skewed.select("*", lead("id").over(Window.partitionBy("key").orderBy("id"))),
    )


def test_with_sequence_deduplicates_heavily_duplicated_row(spark, skewed):
    duplicates_df = spark.range(N_ROWS).selectExpr(
        "0L AS id", "'hot' AS key", "5 AS at"
    )
    actual_df = with_sequence(
        skewed.union(duplicates_df),
        ["key"],
        [col("id")],
        weight=lit(1),
        drop_copies=True,
    )
    assert all("distinct" in path for path in actual_df.inputFiles())
    assert_equal(
        actual_df,
        skewed.select(
            "*", F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
        ),
    )


def test_hot_key_is_sorted_across_multiple_tasks(skewed, with_settings):
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    sequenced_df = with_sequence(
        skewed, ["key"], [col("id")], weight=lit(1)
    ).withColumn("task", spark_partition_id())
    partition_sizes_df = (
        sequenced_df.where("key = 'hot' AND preceding >= 0").groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 3 / 2


@pytest.mark.parametrize("limit", [0, 3, 20_000])
def test_top_n_matches_row_number_for_any_limit(skewed, limit):
    order = [col("at"), -col("id")]
    for keys, actual_df in (
        ["key"],
        get_top_n_per_group(skewed, ["key"], order, limit),
    ), ([], get_top_n(skewed, order, limit)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        assert_equal(
            actual_df,
            skewed.withColumn("place", row_number).where(col("place") <= limit),
        )


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    skewed, with_settings
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in final_plan(joined_df.agg(F.sum("count"), F.sum("id")))
    assert_equal(
        joined_df, skewed.select("*", count("*").over(Window.partitionBy("key")))
    )


def test_local_deduplication_reduces_duplicates_before_shuffle(spark):
    df = spark.range(N_ROWS).selectExpr("if(id % 3 = 0, 0, id) AS view_id")
    deduplicated_df = deduplicate_locally(df, "view_id")
    assert deduplicated_df.where("view_id = 0").count() < 200
    assert_equal(deduplicated_df.distinct(), df.distinct())


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    n = 20_001
    columns = {
        "wide": rng.standard_cauchy(n) ** 5,
        "narrow": 1e9 + rng.random(n) * 1e-3,
        "tiny": np.exp(-rng.random(n) * 600),
        "tied": rng.choice([0.0, -0.0, 0.1, 7.0], n),
        "constant": np.full(n, 0.3),
        "sparse": np.where(np.arange(n) < 4, rng.random(n), np.nan),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_dataframe(
        spark, zip(*columns.values(), strict=True), schema
    ).selectExpr("*", "int(NULL) AS absent")
    probabilities = [0, 0.1234, 0.25, 0.5, 0.999, 1]
    quantiles = compute_exact_quantiles(
        materialize(df, "values"), df.columns, probabilities
    )
    assert quantiles.pop("absent") == [None] * len(probabilities)
    for name, values in columns.items():
        np.testing.assert_allclose(
            quantiles[name],
            np.nanquantile(values, probabilities),
            rtol=1e-14,
            err_msg=name,
        )
