import math
import subprocess
import sys
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from nextread.columns import MODEL_INPUTS, READ_KEYS
from nextread.models.encoder import FrequencyEncoder
from nextread.models.linear import LinearModel
from nextread.models.scorer import Scorer
from nextread.models.trees import CONSTANT_MODEL, Ensemble, Node
from nextread.operators.metrics import compare_models, ndcg
from nextread.operators.selection import select_features
from nextread.operators.training_sets import (
    GroupSizeError,
    check_group_sizes,
    compute_group_sizes,
)
from nextread.queries import prediction_sql
from nextread.queries.prediction import (
    recommend_with_plugged_model,
    retrain_and_recommend,
)
from nextread.queries.training import (
    run_ranking_experiment,
    train_listwise_ranker,
    train_ranker,
)
from nextread.queries.training_sql import TEST_ROWS_SQL, TRAIN_ROWS_SQL
from nextread.session import register_pickle_by_value
from nextread.sources.model_store import (
    ModelStore,
    ModelUnreadableError,
    TreeTableModelSource,
    load_model,
)
from nextread.sources.scratch import create_small_dataframe
from tests.support import rows_of, run_queries, run_duckdb_query, to_sorted_tuples

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class WaveModel(Scorer):
    """A plug-in model that is neither linear nor tree-based and also acts as its own estimator."""

    height: float = 0.0
    version: str = "unsaved"

    kind = "waves"
    input_names = ("day_period_freq", "theme_main_freq")

    def predict(self, features):
        return np.round(
            self.height
            + 30
            * np.sin(
                90
                * np.nan_to_num(
                    features["day_period_freq"] * features["theme_main_freq"]
                )
            ),
            6,
        )

    def fit(self, df, feature_cols, label_col):
        return WaveModel(df.agg(F.max(label_col) / 4).first()[0])

    def describe(self):
        return {"objective": "none", "settings": {}}


@pytest.fixture
def kinds(spark):
    return create_small_dataframe(
        spark, [("a",), ("a",), ("a",), ("",), (None,)], "kind string"
    )


def test_saved_encoder_maps_null_and_unseen_values_to_zero(spark, kinds, tmp_path):
    encoder = FrequencyEncoder(["kind"]).fit(kinds).write_json(str(tmp_path))
    new_df = create_small_dataframe(
        spark, [("a",), ("",), ("A",), (None,)], "kind string"
    )
    assert to_sorted_tuples(encoder.transform(new_df)) == [
        (None, 0),
        ("", 0.25),
        ("A", 0),
        ("a", 0.75),
    ]
    assert to_sorted_tuples(encoder.encode(new_df)) == [
        (None, None),
        ("", 0.25),
        ("A", None),
        ("a", 0.75),
    ]


def test_encoder_works_as_mllib_pipeline_stage(kinds):
    encoded_df = (
        Pipeline(stages=[FrequencyEncoder(["kind"])]).fit(kinds).transform(kinds)
    )
    assert to_sorted_tuples(encoded_df.distinct()) == [
        (None, 0),
        ("", 0.25),
        ("a", 0.75),
    ]


def test_check_group_sizes_raises_on_row_count_mismatch(spark):
    df = create_small_dataframe(
        spark,
        [("train", "a"), ("train", "a"), ("train", "b")],
        "subset string, user_id string",
    )
    assert check_group_sizes(compute_group_sizes(df), df) == 3
    with pytest.raises(GroupSizeError, match="hold 2 rows, but the set has 3"):
        check_group_sizes(compute_group_sizes(df.where("user_id = 'a'")), df)


def test_select_features_returns_selected_columns(spark):
    feature_cols = ["signal", "mirror", "constant", "noise"]
    df = spark.range(300).selectExpr(
        "id AS signal",
        "id % 2 - id AS mirror",
        "0.1D AS constant",
        "hash(id) AS noise",
        "id DIV 100 AS target",
    )
    report_df, selected_df = select_features(df, "correlation", feature_cols)
    assert selected_df.columns == ["signal", "constant", "noise", "target"]
    assert report_df.where("abs_correlation IS NULL").count() == 3
    report_df, selected_df = select_features(df, "univariate", feature_cols, n_best=2)
    assert selected_df.columns == ["signal", "mirror", "target"]
    assert to_sorted_tuples(report_df.where("f_value IS NULL"), "feature", "place") == [
        ("constant", 4)
    ]
    with pytest.raises(ValueError, match="unknown selection method 'forest'"):
        select_features(df, "forest")


def test_ndcg_averages_gain_across_tied_scores(spark):
    scored_df = create_small_dataframe(
        spark, [(3, 0.9), (1, 0.5), (2, 0.5), (0, 0.1)], "target int, score double"
    )
    assert ndcg(scored_df).first().ndcg == pytest.approx(0.98625, abs=1e-5)
    assert ndcg(scored_df, cutoff=2).first().dcg == pytest.approx(
        3 + 1.5 / math.log2(3)
    )


def test_alias_can_only_reference_fully_saved_versions(spark, kinds, tmp_path, caplog):
    store = ModelStore(spark, str(tmp_path))
    encoder = FrequencyEncoder(["kind"]).fit(kinds)
    assert load_model(store) is CONSTANT_MODEL
    assert "no model has the alias 'champion'" in caplog.text

    trees = [
        [Node("x", 0.1, True, 1, 2), Node(leaf_value=-1.5), Node(leaf_value=1 / 3)]
    ]
    assert [store.save(Ensemble(trees * n), encoder, {"n": n}) for n in (1, 2, 3)] == [
        1,
        2,
        3,
    ]
    for version in (2, 1):
        store.set_alias("champion", version)
        assert store.find("champion") == Ensemble(trees * version, str(version))
    assert store.recorded(2, "card") == {"n": 2}
    assert store.encoder(2).mapping.count() == 2

    (tmp_path / "version-3" / "card" / "_SUCCESS").unlink()
    with pytest.raises(ModelUnreadableError, match="not saved whole"):
        store.set_alias("champion", 3)
    assert [model.version for model in store.versions()] == ["1", "2"]
    assert store.save(Ensemble(trees), encoder, {}) == 4


def test_tree_limit_applies_per_model_when_comparing_models(
    spark, awkward_root, monkeypatch
):
    monkeypatch.setattr("nextread.operators.metrics.MODELS_AT_ONCE", 3)
    monkeypatch.setattr("nextread.sources.model_store.MAX_TREES", 6)
    df = spark.range(4).selectExpr(
        "'u' AS user_id",
        "id AS target",
        *(f"id / 4 AS {name}" for name in MODEL_INPUTS),
    )
    assert to_sorted_tuples(
        compare_models(df, TreeTableModelSource(spark, awkward_root).versions()),
        "model",
    ) == list(zip("1234"))
    monkeypatch.setattr("nextread.sources.model_store.MAX_TREES", 5)
    with pytest.raises(ModelUnreadableError, match="more than 5 trees"):
        TreeTableModelSource(spark, awkward_root).find("champion")


def expected_top_five(data_root: str, score_fn) -> list[tuple]:
    """Return each reader's expected recommendations by applying ``score_fn`` to the features of every reader-article pair."""
    articles = run_duckdb_query(data_root, prediction_sql.SERVING_ARTICLE_FEATURES_SQL)
    recommendations = []
    for reader in run_duckdb_query(
        data_root, prediction_sql.SERVING_READER_FEATURES_SQL
    ):
        ranked = sorted(
            (
                -score_fn(
                    {name: (reader | article)[name] or 0 for name in MODEL_INPUTS}
                ),
                article["page_id"],
            )
            for article in articles
        )
        recommendations += [
            (reader["user_id"], rank, page_id, -neg_score, False)
            for rank, (neg_score, page_id) in enumerate(ranked[:5], 1)
            if -neg_score >= 15
        ]
    return sorted(recommendations + expected_cold_start_recommendations(data_root))


def expected_cold_start_recommendations(data_root: str) -> list[tuple]:
    return sorted(
        tuple(row.values())[:5]
        for row in run_duckdb_query(data_root, prediction_sql.RECOMMEND_ALL_READERS_SQL)
        if row["cold_start"]
    )


def test_linear_model_matches_ridge_solution(spark, data_root):
    train_matrix = np.array(
        [
            [1, *(row[name] or 0 for name in (*MODEL_INPUTS, "target"))]
            for row in run_duckdb_query(data_root, TRAIN_ROWS_SQL)
        ]
    )
    # Apply the L2 penalty by appending one row with a target of 0 for each penalised weight.
    augmented_matrix = np.vstack([train_matrix.reshape(-1, 13), np.eye(13)[1:-1]])
    weights = np.linalg.lstsq(augmented_matrix[:, :-1], augmented_matrix[:, -1])[0]
    expected = expected_top_five(
        data_root, lambda features: round(float(weights @ [1, *features.values()]), 6)
    )
    assert to_sorted_tuples(recommend_with_plugged_model(spark, data_root)) == expected


def test_custom_model_is_saved_loaded_and_served(spark, small_root):
    fitted_model = WaveModel(
        max(row["target"] for row in run_duckdb_query(small_root, TRAIN_ROWS_SQL)) / 4
    )
    assert to_sorted_tuples(
        recommend_with_plugged_model(spark, small_root, WaveModel())
    ) == expected_top_five(small_root, fitted_model.predict)


def test_pickled_models_predict_without_package_installed():
    script = "import pickle, sys; sys.modules['nextread'] = None; print(*pickle.load(sys.stdin.buffer)())"
    models = CONSTANT_MODEL, LinearModel(2.0, {})
    pickled_task = cloudpickle.dumps(lambda: [model.predict({}) for model in models])
    assert subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task
    ).split() == [b"0.5", b"2.0"]


def test_unreadable_models_raise_descriptive_error(spark, tmp_path):
    with pytest.raises(ModelUnreadableError, match="cannot read"):
        TreeTableModelSource(spark, str(tmp_path)).find("champion")
    # This file is intentionally corrupt.
    (tmp_path / "ranker_trees.parquet").write_text("not Parquet at all")
    with pytest.raises(ModelUnreadableError, match="cannot read"):
        TreeTableModelSource(spark, str(tmp_path)).find("champion")


def assert_scores_the_test_set(scored_rows: list[dict], data_root: str) -> None:
    test_rows_by_key = {
        tuple(row[name] for name in (*READ_KEYS, "target")): row
        for row in run_duckdb_query(data_root, TEST_ROWS_SQL)
    }
    assert len(scored_rows) == len(test_rows_by_key)
    score_by_features = {}
    for *key, score in (row.values() for row in scored_rows):
        row = test_rows_by_key.pop(tuple(key))
        assert math.isfinite(score)
        assert (
            score_by_features.setdefault(
                tuple(row[name] for name in MODEL_INPUTS), score
            )
            == score
        )


@pytest.fixture(scope="module")
def held_out_scores(spark, medium_root) -> dict:
    queries = {
        "pointwise": train_ranker,
        "listwise": train_listwise_ranker,
        "lists": retrain_and_recommend,
    }
    return dict(
        zip(queries, run_queries(spark, medium_root, *queries.values()), strict=True)
    )


def test_pointwise_ranker_beats_mean_baseline_on_test_set(held_out_scores, medium_root):
    scored_rows = rows_of(held_out_scores["pointwise"])
    assert_scores_the_test_set(scored_rows, medium_root)
    mean = run_duckdb_query(
        medium_root, f"SELECT avg(target) AS mean FROM ({TRAIN_ROWS_SQL})"
    )[0]["mean"]
    targets = [row["target"] for row in scored_rows]
    assert math.dist(targets, [row["score"] for row in scored_rows]) < 0.9 * math.dist(
        targets, [mean] * len(targets)
    )


def test_listwise_ranker_beats_constant_baseline_on_test_set(
    spark, held_out_scores, medium_root
):
    scored_df = spark.createDataFrame(held_out_scores["listwise"])
    assert_scores_the_test_set(rows_of(scored_df), medium_root)
    baseline_df = scored_df.withColumn("score", lit(0.5))
    model_ndcg, baseline_ndcg = (
        ndcg(df, ["user_id"]).agg(avg("ndcg")).first()[0]
        for df in (scored_df, baseline_df)
    )
    assert model_ndcg > baseline_ndcg


def test_retraining_returns_sorted_recommendations_and_preserves_cold_start(
    held_out_scores, medium_root
):
    rows = to_sorted_tuples(held_out_scores["lists"])
    assert [row for row in rows if row[4]] == expected_cold_start_recommendations(
        medium_root
    )
    recommendations_by_features = {}
    for reader_id, *features, _ in (
        row.values()
        for row in run_duckdb_query(
            medium_root, prediction_sql.SERVING_READER_FEATURES_SQL
        )
    ):
        recommendations = [
            (-score, page_id)
            for user_id, _, page_id, score, _ in rows
            if user_id == reader_id
        ]
        assert (
            recommendations
            == sorted(set(recommendations))
            == recommendations_by_features.setdefault(tuple(features), recommendations)
        )
        assert len(recommendations) == 5 and -recommendations[-1][0] >= 15


def test_both_gain_scales_beat_constant_baseline_on_large_training_set(
    spark, large_root
):
    runs_df = run_ranking_experiment(spark, large_root)
    assert (
        run_duckdb_query(large_root, f"SELECT count(*) AS n FROM ({TRAIN_ROWS_SQL})")[
            0
        ]["n"]
        > 20_000
    )
    rankings = []
    for scale, gain in (
        ("exponential", 2.0 ** col("target") - 1),
        ("linear", col("target")),
    ):
        run_df = runs_df.where(col("gain_scale") == scale)
        ((model_ndcg, baseline_ndcg),) = to_sorted_tuples(
            run_df.select("run_ndcg", "constant_ndcg").distinct()
        )
        assert (
            baseline_ndcg
            < model_ndcg
            == pytest.approx(
                ndcg(run_df.withColumn("target", gain), ["user_id"])
                .agg(avg("ndcg"))
                .first()[0]
            )
        )
        rankings.append(
            [row[1:] for row in to_sorted_tuples(run_df, "score", "user_id", "read_no")]
        )
    assert rankings[0] != rankings[1] and sorted(rankings[0]) == sorted(rankings[1])
