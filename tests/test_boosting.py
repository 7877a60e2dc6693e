import math
from contextlib import closing
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from nextread.columns import MissingColumnsError
from nextread.models.batch_sums import FAN_IN, BatchSums
from nextread.models.boosting import (
    BlockCodec,
    BoostingSettings,
    SquaredError,
    fit_boosted_trees,
)
from nextread.models.lambdarank import LambdaRank, lambda_gradients
from nextread.models.trees import CONSTANT_MODEL, Ensemble, Node
from nextread.operators.metrics import ndcg
from nextread.sources.scratch import materialize, create_small_dataframe
from tests.support import to_sorted_tuples

INPUTS = ["a", "b", "flag", "absent"]
LIST_DTYPE = BlockCodec({}, LambdaRank.extra_fields).dtype


@pytest.fixture(scope="module")
def examples(spark):
    """Skewed training data where one reader has half the rows. The label uses an interaction and a nullable feature."""
    df = spark.range(0, 6_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, -1, id % 200) AS user_id",
        "int(id) AS read_no",
        "pmod(hash(id, 1), 50) / 50 AS a",
        "nullif(pmod(hash(id, 2), 5), 0) / 5 AS b",
        "hash(id, 3) > 0 AS flag",
        "double(NULL) AS absent",
    )
    return materialize(
        df.selectExpr("*", "int(if(flag, 40 * a, 5) + if(b IS NULL, 30, 0)) AS target"),
        "examples",
    )


def scores(model, df) -> list[float]:
    return [
        score for _, score in to_sorted_tuples(df.select("read_no", model.score_of(df)))
    ]


def test_tree_routes_ties_left_and_nulls_in_default_direction(spark):
    tree = [
        Node("x", 1.0, False, 2, 1),
        Node("on", 0.0, True, 3, 4),
        *(Node(leaf_value=v) for v in (1.0, 2.0, 4.0)),
    ]
    rows = [(0, 1.0, True), (1, 1.5, False), (2, None, True), (3, None, None)]
    rows = create_small_dataframe(spark, rows, "read_no int, x double, on boolean")
    assert scores(Ensemble([tree, [Node(leaf_value=0.25)]]), rows) == [
        1.25,
        2.25,
        4.25,
        2.25,
    ]
    assert scores(CONSTANT_MODEL, rows) == [0.5] * 4
    with pytest.raises(MissingColumnsError, match="on, x"):
        Ensemble([tree]).score_of(rows.select("read_no"))


def test_batch_sums_tree_aggregate_across_many_partitions(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    with closing(BatchSums(spark.range(0, 1_000, numPartitions=FAN_IN + 5))) as sums:
        assert sums.total(count_and_sum, (2,)).tolist() == [1_000, 499_500]


def test_single_unregularized_tree_predicts_leaf_means(examples):
    settings = BoostingSettings(
        n_trees=1, learning_rate=1, max_depth=4, max_leaves=5, l2_penalty=0
    )
    model = fit_boosted_trees(examples, INPUTS, "target", SquaredError(), settings)
    leaves = to_sorted_tuples(
        examples.groupBy(model.score_of(examples).alias("score")).agg(avg("target"))
    )
    assert len(model.trees) == 1 and len(leaves) == 5
    assert all(score == pytest.approx(mean) for score, mean in leaves)


def test_squared_error_generalizes_feature_interaction_to_test_set(examples):
    train = examples.where("read_no < 4000")
    test = examples.where("read_no >= 4000")
    model = fit_boosted_trees(
        train,
        INPUTS,
        "target",
        SquaredError(),
        BoostingSettings(n_trees=45, learning_rate=0.2),
    )
    rmse, stddev = test.agg(
        sqrt(avg((model.score_of(test) - col("target")) ** 2)), F.stddev("target")
    ).first()
    assert len(model.trees) == 45
    assert rmse < 0.03 * stddev


def test_stale_gradients_keep_rmse_within_tolerance(examples):
    def fit(max_lag: int) -> tuple[list, float]:
        settings = BoostingSettings(
            n_trees=8, learning_rate=0.2, max_depth=3, max_lag=max_lag
        )
        model = fit_boosted_trees(examples, INPUTS, "target", SquaredError(), settings)
        return (
            model.trees,
            examples.agg(
                sqrt(avg((model.score_of(examples) - col("target")) ** 2))
            ).first()[0],
        )

    (baseline_trees, baseline_rmse), (stale_trees, stale_rmse) = fit(0), fit(2)
    assert baseline_trees[0] == stale_trees[0] and stale_rmse < 1.05 * baseline_rmse


def test_label_gain_is_configurable_and_defaults_to_exponential(spark):
    objectives = LambdaRank(), LambdaRank("linear"), LambdaRank([0, 5, 6, 10])
    gains = spark.range(3, 4).select(
        *(objective.gain_of(col("id")) for objective in objectives)
    )
    assert gains.first() == (7, 3, 10)


def test_lambdarank_generalizes_to_unseen_readers(examples):
    train = examples.where("user_id < 100")
    test = examples.where("user_id >= 100")
    model = fit_boosted_trees(
        train, INPUTS, "target", LambdaRank("linear"), BoostingSettings(n_trees=15)
    )
    reader_ndcg = ndcg(test.withColumn("score", model.score_of(test)), ["user_id"])
    assert reader_ndcg.agg(avg("ndcg")).first()[0] > 0.97


def test_splitting_large_query_groups_across_blocks_does_not_change_model(
    examples, with_settings, monkeypatch
):
    monkeypatch.setattr("nextread.models.boosting.MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr("nextread.models.batch_sums.FAN_IN", 4)
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"})
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings = BoostingSettings(n_trees=4, max_depth=2)
    unsplit_model, split_model = (
        fit_boosted_trees(
            examples, INPUTS, "target", LambdaRank(spread_above=threshold), settings
        )
        for threshold in (10**6, 400)
    )
    assert scores(split_model, examples) == pytest.approx(
        scores(unsplit_model, examples)
    )


def test_lambda_gradients_match_brute_force_pairwise_reference():
    rng = np.random.default_rng(5)
    block = np.zeros(90, LIST_DTYPE)
    block["list_id"], block["row_id"] = rng.choice([7, 7, 7, -2, 3], 90), np.arange(90)
    block["label"], block["score"] = (
        rng.integers(0, 6, 90) * (block["list_id"] != 3),
        rng.integers(0, 9, 90) / 4,
    )

    def dcg(labels) -> float:
        return sum(
            float(label) / math.log2(rank + 2) for rank, label in enumerate(labels[:10])
        )

    expected = np.zeros((2, 90))
    for list_id in (7, -2):
        rows = sorted(
            block[block["list_id"] == list_id],
            key=lambda row: (-row["score"], row["row_id"]),
        )
        labels = [row["label"] for row in rows]
        for i, j in combinations(range(len(rows)), 2):
            swapped = list(labels)
            swapped[i], swapped[j] = labels[j], labels[i]
            delta_ndcg = abs(dcg(swapped) - dcg(labels)) / dcg(
                sorted(labels, reverse=True)
            )
            positive, negative = (
                (rows[i], rows[j]) if labels[i] > labels[j] else (rows[j], rows[i])
            )
            rho = 1 / (1 + math.exp(positive["score"] - negative["score"]))
            expected[:, positive["row_id"]] += delta_ndcg * rho, delta_ndcg * rho * (
                1 - rho
            )
            expected[:, negative["row_id"]] += -delta_ndcg * rho, delta_ndcg * rho * (
                1 - rho
            )

    rows, gradient_stats = lambda_gradients(block, np.zeros(0, LIST_DTYPE), cutoff=10)
    np.testing.assert_allclose(
        gradient_stats[:2, rows["row_id"].argsort()], expected, atol=1e-12
    )


@pytest.mark.parametrize(
    "objective", [SquaredError(), LambdaRank()], ids=lambda objective: objective.name
)
def test_empty_training_set_yields_zero_scores(examples, objective):
    model = fit_boosted_trees(
        examples.limit(0),
        INPUTS,
        "target",
        objective,
        BoostingSettings(n_trees=2, max_depth=2),
    )
    assert set(scores(model, examples)) == {0.0}
