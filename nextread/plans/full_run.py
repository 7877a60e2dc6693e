"""End-to-end pipeline: build features from raw tables, train a model and generate recommendations."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, coalesce, count

from nextread.models.boosting import BoostedTrees
from nextread.models.scorer import Learner
from nextread.operators.few_keys import split_by_candidate_keys
from nextread.operators.holdout import get_ground_truth_reads
from nextread.operators.metrics import compute_hit_details, compute_hit_flags, hit_rate
from nextread.operators.recommend import collect_in_rank_order
from nextread.plans.features import (
    FEATURE_INPUT_TABLES,
    FeatureSettings,
    get_feature_table_name,
    run_feature_job,
)
from nextread.plans.ingest import CONVERTED_ROOT, CsvSource, Headers, convert_csv_inputs
from nextread.plans.prediction import (
    RECOMMENDATIONS_TABLE,
    load_all_readers,
    run_prediction_job,
)
from nextread.plans.training import model_store, run_training_job, run_training_set_job
from nextread.sources.model_store import CHAMPION, ModelUnreadableError
from nextread.sources.tables import read_table
from nextread.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGES = ("features", "sets", "training", "prediction", "evaluation")
RUN_INPUT_TABLES = (*FEATURE_INPUT_TABLES, "holdout_reads")


def run_all(
    data_root: str,
    workspace: Workspace,
    start_at: str = STAGES[0],
    feature_settings: FeatureSettings = FeatureSettings(),
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Run the pipeline stages in order and return the saved recommendations.

    A failure stops all downstream stages. Stages share data only through the workspace, so the run can be
    resumed from any stage.
    """
    if start_at not in STAGES:
        raise ValueError(f"unknown stage {start_at!r}; choose from {', '.join(STAGES)}")
    jobs = {
        "features": lambda: run_feature_job(data_root, workspace, feature_settings),
        "sets": lambda: run_training_set_job(workspace),
        "training": lambda: run_training_job(workspace, learner),
        "prediction": lambda: _recommend_to_all_readers(data_root, workspace),
        "evaluation": lambda: _record_hit_rate(data_root, workspace),
    }
    for stage in STAGES[STAGES.index(start_at) :]:
        logger.info("running stage %s", stage)
        jobs[stage]()
    return workspace.read(RECOMMENDATIONS_TABLE)


def run_all_from_csv(
    histories: CsvSource,
    articles: CsvSource,
    validation: CsvSource,
    workspace: Workspace,
    headers: Headers = None,
    start_at: str = STAGES[0],
    feature_settings: FeatureSettings = FeatureSettings(),
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Run the pipeline on CSV files or directories, parsing them only once. ``headers`` maps headers to columns."""
    if start_at == STAGES[0]:
        convert_csv_inputs(
            workspace,
            dict(zip(RUN_INPUT_TABLES, (histories, articles, validation), strict=True)),
            headers,
        )
    return run_all(
        workspace.path(CONVERTED_ROOT), workspace, start_at, feature_settings, learner
    )


def summarize_reader_outcomes(data_root: str, workspace: Workspace) -> DataFrame:
    """Summarize a completed run per reader: reads, labels, recommendations and a hit flag for validation readers."""
    recommendations_df = workspace.read(RECOMMENDATIONS_TABLE)
    label_aggs = count("*").alias("n_labelled"), F.sum("target").alias("target_sum")
    recommendation_aggs = (
        collect_in_rank_order("page_id").alias("recommended_pages"),
        array_compact(collect_in_rank_order("score")).alias("scores"),
    )
    ground_truth_df = get_ground_truth_reads(
        read_table(workspace.spark, data_root, "holdout_reads")
    )
    outcomes_df = load_all_readers(workspace.spark, data_root)
    for per_reader_df in (
        workspace.read(get_feature_table_name("reads"))
        .groupBy("user_id")
        .agg(count("*").alias("n_reads")),
        workspace.read(get_feature_table_name("final"))
        .groupBy("user_id")
        .agg(*label_aggs),
        recommendations_df.groupBy("user_id").agg(
            *recommendation_aggs, bool_or("cold_start").alias("cold_start")
        ),
        compute_hit_details(ground_truth_df, recommendations_df).select(
            "user_id", "true_pages", "hit"
        ),
    ):
        outcomes_df = outcomes_df.join(per_reader_df, "user_id", "left")
    numeric_cols = ["n_reads", "n_labelled", "target_sum"]
    array_cols = (
        coalesce(name, array()).alias(name)
        for name in ("true_pages", "recommended_pages", "scores")
    )
    return outcomes_df.fillna(
        dict.fromkeys(numeric_cols, 0) | {"cold_start": False}
    ).select("user_id", *numeric_cols, *array_cols, "cold_start", "hit")


def _get_champion_version(workspace: Workspace) -> int:
    version = model_store(workspace).version_of(CHAMPION)
    if version is None:
        raise ModelUnreadableError(
            f"{workspace.root} has no trained model; start at the stage 'training'"
        )
    return version


def _recommend_to_all_readers(data_root: str, workspace: Workspace) -> None:
    logger.info("recommending with version %d", _get_champion_version(workspace))
    run_prediction_job(
        workspace, load_all_readers(workspace.spark, data_root), model_store(workspace)
    )


def _record_hit_rate(data_root: str, workspace: Workspace) -> None:
    ground_truth_df = get_ground_truth_reads(
        read_table(workspace.spark, data_root, "holdout_reads")
    )
    recommendations_df = workspace.read(RECOMMENDATIONS_TABLE)
    # Only readers who read a page recommended to anyone can have a hit, so filter out the rest to reduce the shuffle.
    _, candidate_reads_df = split_by_candidate_keys(
        ground_truth_df, recommendations_df, "page_id"
    )
    _, candidate_recommendations_df = split_by_candidate_keys(
        recommendations_df, candidate_reads_df, "user_id"
    )
    metrics = (
        hit_rate(compute_hit_flags(ground_truth_df, candidate_recommendations_df))
        .first()
        .asDict()
    )
    model_store(workspace).record(
        _get_champion_version(workspace), "holdout_metrics", metrics
    )
    logger.info("on the validation file: %s", metrics)
