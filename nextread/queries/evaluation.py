"""Evaluation metrics for stored models, with their baselines and ground-truth labels."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from nextread.models.trees import CONSTANT_MODEL
from nextread.operators.articles import get_latest_articles, parse_catalogue
from nextread.operators.holdout import (
    collect_ground_truth,
    get_holdout_readers,
    get_ground_truth_reads,
)
from nextread.operators.metrics import (
    NDCG_CUTOFF,
    compare_models,
    compute_hit_details,
    hit_rate,
    compute_hit_rates,
)
from nextread.operators.popularity import (
    MOST_READ_LIMIT,
    get_most_viewed,
    own_favourites,
)
from nextread.operators.recommend import DEFAULT_TOP_K
from nextread.operators.sampling import sample_by_count
from nextread.operators.training_sets import TEST
from nextread.plans.evaluation import (
    RECOMMENDED_PAGES_TABLE,
    TRUE_PAGES_TABLE,
    export_baseline,
    export_relevance,
    export_submission,
    run_grading_job,
    run_hit_job,
    run_ndcg_job,
)
from nextread.plans.prediction import load_recommender
from nextread.plans.training import predict_test_set, get_training_table_name
from nextread.queries.upstream import (
    build_feature_plan,
    create_serving_workspace,
    with_set,
)
from nextread.sources.model_store import TreeTableModelSource, load_model
from nextread.sources.scratch import new_scratch_path
from nextread.sources.tables import read_table

QUICK_CHECK_READERS = 5


def score_test_set(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every read in the test set with the champion model."""
    return predict_test_set(
        with_set(spark, data_root, TEST),
        load_model(TreeTableModelSource(spark, data_root)),
    )


def evaluate_ndcg(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the champion model's NDCG@10, treating the test set as a single ranking."""
    return run_ndcg_job(
        with_set(spark, data_root, TEST), TreeTableModelSource(spark, data_root)
    )


def ndcg_per_reader(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the champion model's NDCG@10 per reader on the test set."""
    return run_ndcg_job(
        with_set(spark, data_root, TEST),
        TreeTableModelSource(spark, data_root),
        per_reader=True,
    )


def compare_model_versions(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare test set ranking metrics across all stored model versions and the constant fallback."""
    test_df = with_set(spark, data_root, TEST).read(get_training_table_name(TEST))
    return compare_models(
        test_df,
        chain(TreeTableModelSource(spark, data_root).versions(), [CONSTANT_MODEL]),
    )


def hit_details_per_reader(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each holdout reader's recommended and ground-truth pages, and whether they overlap."""
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    run_hit_job(
        workspace,
        read_table(spark, data_root, "holdout_reads"),
        TreeTableModelSource(spark, data_root),
    )
    return compute_hit_details(
        workspace.read(TRUE_PAGES_TABLE), workspace.read(RECOMMENDED_PAGES_TABLE)
    )


def evaluate_hit_rate(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the fraction of holdout readers who read at least one of their top 5 recommendations."""
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    return hit_rate(
        run_hit_job(
            workspace,
            read_table(spark, data_root, "holdout_reads"),
            TreeTableModelSource(spark, data_root),
        )
    )


def grade_submissions(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute NDCG@10 per holdout reader from the champion and own-history CSV submissions."""
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    holdout = read_table(spark, data_root, "holdout_reads")
    submission_paths = {
        name: workspace.path(f"submissions/{name}")
        for name in ("champion", "own_history")
    }
    recommendations = load_recommender(
        workspace, TreeTableModelSource(spark, data_root)
    ).recommend(get_holdout_readers(holdout), NDCG_CUTOFF)
    export_submission(recommendations, submission_paths["champion"])
    export_baseline(
        read_table(spark, data_root, "reader_histories"),
        holdout,
        submission_paths["own_history"],
    )
    export_relevance(holdout, workspace.path("labels"))
    return run_grading_job(workspace, submission_paths, workspace.path("labels"))


def baseline_hit_rates(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute hit rates for the own-history, popularity and recency baselines."""
    holdout = read_table(spark, data_root, "holdout_reads")
    baselines = {
        "own_history": own_favourites(
            read_table(spark, data_root, "reader_histories"),
            get_holdout_readers(holdout),
        ),
        "most_read": get_most_viewed(
            read_table(spark, data_root, "page_views"), "page_id", MOST_READ_LIMIT
        ),
        "newest": get_latest_articles(
            parse_catalogue(read_table(spark, data_root, "articles")), DEFAULT_TOP_K
        ),
    }
    return compute_hit_rates(holdout, baselines)


def baseline_top_pages(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the 10 most read pages in each holdout reader's history and export them as CSV."""
    histories = read_table(spark, data_root, "reader_histories")
    return export_baseline(
        histories,
        read_table(spark, data_root, "holdout_reads"),
        new_scratch_path(spark, "baseline"),
    )


def holdout_ground_truth(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the distinct pages read by each reader in the holdout set."""
    return collect_ground_truth(
        get_ground_truth_reads(read_table(spark, data_root, "holdout_reads"))
    )


def sample_holdout_readers(
    spark: SparkSession, data_root: str, n_readers: int = QUICK_CHECK_READERS
) -> DataFrame:
    """Return a random sample of holdout readers with their ground-truth pages."""
    sample = sample_by_count(read_table(spark, data_root, "holdout_reads"), n_readers)
    return collect_ground_truth(get_ground_truth_reads(sample)).select(
        "user_id", "true_pages"
    )


def export_relevance_labels(spark: SparkSession, data_root: str) -> DataFrame:
    """Return graded relevance labels for the holdout set and export them as CSV. Earlier reads rank higher."""
    return export_relevance(
        read_table(spark, data_root, "holdout_reads"),
        new_scratch_path(spark, "relevance"),
    )
