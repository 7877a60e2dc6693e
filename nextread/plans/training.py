"""Training jobs: split the final feature table into train and test sets, then fit and save a model."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, raise_error, sqrt, when

from nextread.columns import MODEL_INPUTS, READ_KEYS, require_columns
from nextread.models.boosting import BoostedTrees, BoostingSettings
from nextread.models.encoder import FrequencyEncoder, FrequencyEncoderModel
from nextread.models.scorer import Learner, Scorer
from nextread.operators.metrics import ndcg
from nextread.operators.readers import repartition_by_reader
from nextread.operators.reports import compute_cold_start_shares
from nextread.operators.sampling import DEFAULT_SEED
from nextread.operators.selection import select_features
from nextread.operators.training_sets import (
    SUBSETS,
    TEST,
    TEST_PERCENT,
    TRAIN,
    check_group_sizes,
    compute_group_sizes,
    split_reads,
)
from nextread.plans.features import get_feature_table_name
from nextread.session import run_concurrently
from nextread.sources.model_store import CHAMPION, ModelStore
from nextread.sources.workspace import Workspace

logger = logging.getLogger(__name__)

LISTWISE_SETTINGS = BoostingSettings(learning_rate=0.05, max_depth=6, max_leaves=39)


def get_training_table_name(name: str) -> str:
    """Return the workspace name of a training table."""
    return f"training/{name}"


def model_store(workspace: Workspace) -> ModelStore:
    return ModelStore(workspace.spark, workspace.path("models"))


def split_features(
    workspace: Workspace, seed: int = DEFAULT_SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Read the final feature table, drop cold-start readers and assign each row to a ``subset``."""
    return split_reads(
        workspace.read(get_feature_table_name("final")), seed, test_percent
    )


def write_encoder(workspace: Workspace, split: DataFrame) -> FrequencyEncoderModel:
    """Fit the encoder on the train rows only, save it as JSON and return the reloaded encoder."""
    encoder = FrequencyEncoder().fit(split.where(col("subset") == TRAIN))
    return encoder.write_json(workspace.path(get_training_table_name("encoder")))


def write_sets(
    workspace: Workspace, split: DataFrame, subsets: Sequence[str] = SUBSETS
) -> list[DataFrame]:
    """Write the encoder and the given subsets. Test rows are encoded as at inference, with 0 for unseen values."""
    encoder = write_encoder(workspace, split)
    encode_fns = {TRAIN: encoder.encode, TEST: encoder.transform}
    datasets = {
        get_training_table_name(subset): encode_fns[subset](
            split.where(col("subset") == subset)
        ).select(*READ_KEYS, lit(subset).alias("subset"), *MODEL_INPUTS, "target")
        for subset in subsets
    }
    return list(workspace.write_all(datasets).values())


def write_groups(workspace: Workspace, subset: str, rows: DataFrame) -> DataFrame:
    """Write per-reader group sizes, check that they sum to the subset's row count and return them with that count."""
    group_sizes_df = workspace.write(
        get_training_table_name(f"{subset}_groups"), compute_group_sizes(rows)
    )
    return group_sizes_df.withColumn(
        "subset_rows", lit(check_group_sizes(group_sizes_df, rows)).cast("bigint")
    )


def run_training_set_job(
    workspace: Workspace, seed: int = DEFAULT_SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Write the train and test sets (in full and as features and target only), their group sizes and the encoder."""
    datasets = dict(
        zip(
            SUBSETS,
            write_sets(workspace, split_features(workspace, seed, test_percent)),
            strict=True,
        )
    )
    cold_start_df = compute_cold_start_shares(
        workspace.read(get_feature_table_name("final")), {"final": lit(True)}
    )
    actions = {"cold_start": cold_start_df.first}
    for subset, subset_df in datasets.items():
        inputs_df = subset_df.select(*MODEL_INPUTS, "target")
        actions[f"{subset}_inputs"] = partial(
            workspace.write, get_training_table_name(f"{subset}_inputs"), inputs_df
        )
        actions[f"{subset}_groups"] = partial(
            write_groups, workspace, subset, subset_df
        )
    cold_start_stats = run_concurrently(workspace.spark, actions)["cold_start"]
    logger.info(
        "dropped %s cold-start rows, %s%% of all",
        cold_start_stats.cold_rows,
        cold_start_stats.cold_percent,
    )
    return datasets[TRAIN].unionByName(datasets[TEST])


def run_selection_job(workspace: Workspace, method: str) -> DataFrame:
    """Write the train set with only the features selected by ``method`` and return the selection report."""
    report_df, selected_df = select_features(
        workspace.read(get_training_table_name(TRAIN)), method
    )
    workspace.write(get_training_table_name(f"selected_by_{method}"), selected_df)
    return report_df


def predict_test_set(workspace: Workspace, model: Scorer) -> DataFrame:
    """Score the saved test set and return its keys, targets and ``score``."""
    test_df = workspace.read(get_training_table_name(TEST))
    return test_df.select(*READ_KEYS, "target", model.score_of(test_df).alias("score"))


def run_training_job(
    workspace: Workspace, learner: Learner = BoostedTrees(), alias: str = CHAMPION
) -> DataFrame:
    """Fit a model on the saved train set, save it as a new version and return its test scores.

    The alias is updated last, after the saved model has been reloaded and has scored the test set.
    """
    n_rows = _check_train_set(workspace)
    version = _save_model(workspace, _fit(workspace, learner), learner, n_rows)
    store = model_store(workspace)
    scored_df = workspace.write(
        get_training_table_name("test_scores"),
        predict_test_set(workspace, store.load(version)),
    )
    metrics = _collect_metrics(
        {
            "rmse": scored_df.agg(sqrt(avg((col("score") - col("target")) ** 2))),
            "ndcg": ndcg(scored_df).select("ndcg"),
            "mean_reader_ndcg": _compute_mean_reader_ndcg(scored_df),
        }
    )
    store.record(version, "test_metrics", metrics)
    store.set_alias(alias, version)
    logger.info("version %d is now %s: %s", version, alias, metrics)
    return scored_df


def run_experiment(workspace: Workspace, runs: Mapping[str, BoostedTrees]) -> DataFrame:
    """Fit each named run, save it as a separate version with its metrics, and return all test scores by ``run``.

    ``run_ndcg`` is the mean NDCG per test reader using the run's gain function; ``constant_ndcg`` is the constant-score
    baseline. Raises if a saved model scores differently from the fitted one. Aliases are not updated.
    """
    n_rows = _check_train_set(workspace)
    store = model_store(workspace)
    models = run_concurrently(
        workspace.spark, {name: partial(_fit, workspace, runs[name]) for name in runs}
    )
    versions = {
        name: _save_model(workspace, models[name], runs[name], n_rows) for name in runs
    }

    def evaluate_run(name: str) -> DataFrame:
        test_df = workspace.read(get_training_table_name(TEST))
        fitted_score, saved_score = (
            model.score_of(test_df)
            for model in (models[name], store.load(versions[name]))
        )
        score = when(fitted_score == saved_score, saved_score).otherwise(
            raise_error(f"the saved model of run {name} scores differently")
        )
        scored_df = workspace.write(
            get_training_table_name(f"runs/{name}"),
            test_df.select(*READ_KEYS, "target", score.alias("score")),
        )
        gains_df = scored_df.withColumn(
            "target", runs[name].objective.gain_of(col("target"))
        )
        ndcg_inputs = {
            "run_ndcg": gains_df,
            "constant_ndcg": gains_df.withColumn("score", lit(0.0)),
        }
        metrics = _collect_metrics(
            {
                metric: _compute_mean_reader_ndcg(df)
                for metric, df in ndcg_inputs.items()
            }
        )
        store.record(versions[name], "test_metrics", {"run": name, **metrics})
        logger.info("run %s is version %d: %s", name, versions[name], metrics)
        metric_cols = (
            lit(value).cast("double").alias(metric) for metric, value in metrics.items()
        )
        return scored_df.select(lit(name).alias("run"), "*", *metric_cols)

    results = run_concurrently(
        workspace.spark, {name: partial(evaluate_run, name) for name in runs}
    )
    return reduce(DataFrame.unionByName, results.values())


def _check_train_set(workspace: Workspace) -> int:
    train_df = workspace.read(get_training_table_name(TRAIN))
    require_columns(train_df, (*READ_KEYS, *MODEL_INPUTS, "target"), "the train set")
    return check_group_sizes(
        workspace.read(get_training_table_name(f"{TRAIN}_groups")), train_df
    )


def _fit(workspace: Workspace, learner: Learner) -> Scorer:
    return learner.fit(
        workspace.read(get_training_table_name(TRAIN)), MODEL_INPUTS, "target"
    )


def _save_model(
    workspace: Workspace, model: Scorer, learner: Learner, n_rows: int
) -> int:
    encoder = FrequencyEncoderModel.read_json(
        workspace.spark, workspace.path(get_training_table_name("encoder"))
    )
    model_card = {
        **learner.describe(),
        "inputs": MODEL_INPUTS,
        "training_rows": n_rows,
        "n_inputs": len(MODEL_INPUTS),
    }
    return model_store(workspace).save(model, encoder, model_card)


def _compute_mean_reader_ndcg(predictions: DataFrame) -> DataFrame:
    return ndcg(repartition_by_reader(predictions), ["user_id"]).agg(avg("ndcg"))


def _collect_metrics(metric_dfs: Mapping[str, DataFrame]) -> dict[str, float | None]:
    spark = next(iter(metric_dfs.values())).sparkSession
    rows = run_concurrently(
        spark, {name: metric_df.first for name, metric_df in metric_dfs.items()}
    )
    return {name: row[0] for name, row in rows.items()}
