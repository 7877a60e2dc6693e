"""Evaluation jobs: hit rate on the holdout set, NDCG on the test set, and submission and label exports and scoring."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnan, lit, raise_error, when

from nextread.operators.holdout import (
    get_holdout_readers,
    relevance_labels,
    get_ground_truth_reads,
)
from nextread.operators.metrics import (
    NDCG_CUTOFF,
    evaluate_submissions,
    compute_hit_flags,
    ndcg,
)
from nextread.operators.ordering import with_row_number
from nextread.operators.popularity import MOST_READ_LIMIT, own_favourites
from nextread.operators.recommend import DEFAULT_TOP_K, MIN_SCORE
from nextread.operators.sampling import sample_by_count
from nextread.plans.ingest import CsvSource, Headers, convert_csv_inputs
from nextread.plans.prediction import load_recommender
from nextread.plans.training import predict_test_set
from nextread.session import run_concurrently
from nextread.sources.csv_files import read_csv_strict
from nextread.sources.csv_tables import write_csv
from nextread.sources.model_store import CHAMPION, ModelSource, load_model
from nextread.sources.scratch import materialize, scratch_scope
from nextread.sources.tables import read_table
from nextread.sources.workspace import Workspace

logger = logging.getLogger(__name__)

HITS_TABLE = "evaluation/hits"
TRUE_PAGES_TABLE = "evaluation/true_pages"
RECOMMENDED_PAGES_TABLE = "evaluation/recommended_pages"
NDCG_TABLE = "evaluation/grades"
MEAN_NDCG_TABLE = "evaluation/mean_grades"
SUBMISSION_SCHEMA = "user_id string, page_id string"
LABEL_SCHEMA = f"{SUBMISSION_SCHEMA}, relevance int"


def read_holdout_csv(
    workspace: Workspace, source: CsvSource, headers: Headers = None
) -> DataFrame:
    """Read holdout CSV files of ``user_id`` and ``history``. ``line_no`` increases by file path, then row position."""
    data_root = convert_csv_inputs(workspace, {"holdout_reads": source}, headers)
    return read_table(workspace.spark, data_root, "holdout_reads")


@scratch_scope()
def run_hit_job(
    workspace: Workspace,
    holdout: DataFrame,
    models: ModelSource,
    alias: str = CHAMPION,
    length: int = DEFAULT_TOP_K,
    min_score: float = MIN_SCORE,
    n_readers: int | None = None,
) -> DataFrame:
    """Generate recommendations for the holdout readers, or a sample of them, and return a ``hit`` flag per reader.

    Also writes the ground truth and recommended pages, with one row per reader and page.
    """
    if n_readers is not None:
        holdout = sample_by_count(holdout, n_readers)
    recommendations = load_recommender(workspace, models, alias).recommend(
        get_holdout_readers(holdout), length, min_score
    )
    tables = {
        TRUE_PAGES_TABLE: get_ground_truth_reads(holdout),
        RECOMMENDED_PAGES_TABLE: recommendations.select(
            "user_id", "place", "page_id", "cold_start"
        ),
    }
    return workspace.write(
        HITS_TABLE, compute_hit_flags(*workspace.write_all(tables).values())
    )


def run_ndcg_job(
    workspace: Workspace,
    models: ModelSource,
    alias: str = CHAMPION,
    cutoff: int = NDCG_CUTOFF,
    per_reader: bool = False,
) -> DataFrame:
    """Compute a model's NDCG on the stored test set, as one ranking or per reader. Fails on null or NaN scores."""
    score = col("score")
    validated_score = when(
        score.isNull() | isnan(score), raise_error("a test row got no score")
    ).otherwise(score)
    predictions = predict_test_set(workspace, load_model(models, alias)).withColumn(
        "score", validated_score
    )
    return ndcg(predictions, ["user_id"] if per_reader else [], cutoff)


def export_relevance(holdout: DataFrame, output_dir: str) -> DataFrame:
    """Write the holdout set's graded relevance labels as CSV and return them."""
    labels = materialize(relevance_labels(holdout), "relevance-labels")
    write_csv(labels, output_dir)
    return labels


def export_submission(recommendations: DataFrame, output_dir: str) -> None:
    """Write top-k recommendations as CSV of reader and page. Each reader's rows go to one file, in rank order."""
    write_csv(
        recommendations.repartition("user_id")
        .sortWithinPartitions("user_id", "place")
        .select("user_id", "page_id"),
        output_dir,
    )


def export_baseline(
    histories: DataFrame,
    holdout: DataFrame,
    output_dir: str,
    length: int = MOST_READ_LIMIT,
) -> DataFrame:
    """Write each holdout reader's most-read pages as a baseline submission and return them with read counts."""
    most_read_pages = materialize(
        own_favourites(histories, get_holdout_readers(holdout), length),
        "own-favourites",
    )
    export_submission(most_read_pages, output_dir)
    return most_read_pages


@scratch_scope()
def run_grading_job(
    workspace: Workspace,
    submissions: Mapping[str, CsvSource],
    labels: CsvSource,
    headers: Headers = None,
    cutoff: int = NDCG_CUTOFF,
) -> DataFrame:
    """Write each named CSV submission's NDCG per labelled reader and its mean, and return the per-reader scores.

    A submission has ``user_id`` and ``page_id`` columns, with each reader's top-ranked page first.
    """

    def read_source(source: CsvSource, schema: str) -> DataFrame:
        # Every row in these files belongs to a reader, so an empty user_id is an empty string rather than null.
        return read_csv_strict(workspace.spark, source, schema, headers).fillna(
            {"user_id": ""}
        )

    read_tasks = {
        name: partial(read_source, source, SUBMISSION_SCHEMA)
        for name, source in submissions.items()
    }
    labels_df, *submission_dfs = run_concurrently(
        workspace.spark,
        {None: partial(read_source, labels, LABEL_SCHEMA), **read_tasks},
    ).values()
    tagged_dfs = (
        df.withColumn("submission", lit(name))
        for name, df in zip(submissions, submission_dfs, strict=True)
    )
    combined = materialize(reduce(DataFrame.unionByName, tagged_dfs), "submissions")
    ranked = with_row_number(
        combined, ["submission", "user_id"], [col("file_path"), col("record_no")]
    )
    ndcg_scores = workspace.write(
        NDCG_TABLE, evaluate_submissions(ranked, list(submissions), labels_df, cutoff)
    )
    mean_scores = workspace.write(
        MEAN_NDCG_TABLE,
        ndcg_scores.groupBy("submission").agg(avg("ndcg").alias("mean_ndcg")),
    )
    for name, mean_ndcg in mean_scores.collect():
        logger.info("submission %s has a mean NDCG of %.4f", name, mean_ndcg)
    return ndcg_scores
