"""Queries for recommendations and their serving features."""

from pyspark.sql import DataFrame, SparkSession

from nextread.models.linear import Ridge
from nextread.models.scorer import Learner
from nextread.operators.articles import deduplicate_articles, parse_catalogue
from nextread.operators.histories import find_most_active_reader
from nextread.operators.popularity import get_most_viewed
from nextread.operators.recommend import recommend_latest_to_new_readers
from nextread.operators.serving import build_reader_features
from nextread.operators.training_sets import TRAIN
from nextread.operators.unread import get_unread_articles, summarize_unread_articles
from nextread.plans.full_run import run_all
from nextread.plans.prediction import (
    load_all_readers,
    describe_serving,
    load_candidates,
    load_recommender,
    recommend_to_reader,
    run_prediction_job,
    run_request_job,
)
from nextread.plans.training import (
    model_store,
    run_training_job,
    get_training_table_name,
)
from nextread.queries.upstream import (
    build_feature_plan,
    create_training_workspace,
    create_serving_workspace,
    with_set,
)
from nextread.sources.model_store import TreeTableModelSource
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import read_table
from nextread.sources.workspace import Workspace


def serving_article_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the model features and display columns for every candidate article."""
    return load_candidates(
        create_serving_workspace(build_feature_plan(spark, data_root))
    )


def serving_reader_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the model features for each known reader."""
    return build_reader_features(
        with_set(spark, data_root, TRAIN).read(get_training_table_name(TRAIN))
    )


def serving_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Summarize the serving setup: champion model version and size, and known reader and article counts."""
    return describe_serving(
        with_set(spark, data_root, TRAIN), TreeTableModelSource(spark, data_root)
    )


def recommend_all_readers(spark: SparkSession, data_root: str) -> DataFrame:
    """Recommend the champion model's top 5 articles to known readers and the latest 5 to cold-start readers."""
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    return run_prediction_job(
        workspace,
        load_all_readers(spark, data_root),
        TreeTableModelSource(spark, data_root),
    )


def recommend_for_reader(
    spark: SparkSession, data_root: str, user_id: str | None = None
) -> DataFrame:
    """Return a reader's recommendations with status and model version. Defaults to the most active reader."""
    plan = build_feature_plan(spark, data_root)
    reader_id = (
        find_most_active_reader(plan.scored_reads) if user_id is None else user_id
    )
    response = recommend_to_reader(
        create_serving_workspace(plan),
        reader_id or "",
        TreeTableModelSource(spark, data_root),
    )
    return response.limit(0) if reader_id is None else response


def recommend_with_plugged_model(
    spark: SparkSession, data_root: str, learner: Learner = Ridge()
) -> DataFrame:
    """Train and store a model using ``learner`` (ridge by default), then use it to recommend to all readers."""
    workspace = create_training_workspace(spark, data_root, with_articles=True)
    run_training_job(workspace, learner)
    recommendations = run_prediction_job(
        workspace, load_all_readers(spark, data_root), model_store(workspace)
    )
    return recommendations.select("user_id", "place", "page_id", "score", "cold_start")


def answer_requests(spark: SparkSession, data_root: str) -> DataFrame:
    """Return recommendations for each request, applying its result limit and minimum score."""
    requests = read_table(spark, data_root, "rec_requests")
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    return run_request_job(workspace, requests, TreeTableModelSource(spark, data_root))


def recommend_unread(spark: SparkSession, data_root: str) -> DataFrame:
    """Recommend the champion model's top 5 unread articles to each known reader."""
    plan = build_feature_plan(spark, data_root)
    recommender = load_recommender(
        create_serving_workspace(plan), TreeTableModelSource(spark, data_root)
    )
    return recommender.recommend_unread(plan.scored_reads)


def recommend_cold_start(spark: SparkSession, data_root: str) -> DataFrame:
    """Recommend the latest 5 catalogue articles to each holdout reader with no history."""
    return recommend_latest_to_new_readers(
        read_table(spark, data_root, "holdout_reads"),
        read_table(spark, data_root, "reader_histories"),
        parse_catalogue(read_table(spark, data_root, "articles")),
    )


def retrain_and_recommend(spark: SparkSession, data_root: str) -> DataFrame:
    """Build the features, train a new champion model and generate recommendations for all readers."""
    recommendations = run_all(data_root, Workspace.temporary(spark))
    return recommendations.select("user_id", "place", "page_id", "score", "cold_start")


def unread_article_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each reader's read and unread article counts and their latest unread article."""
    catalogue = parse_catalogue(read_table(spark, data_root, "articles"))
    return summarize_unread_articles(
        read_table(spark, data_root, "page_views"), catalogue
    )


def unread_articles_for_reader(
    spark: SparkSession, data_root: str, user_id: str | None = None
) -> DataFrame:
    """Return all articles a reader has not viewed. Defaults to the reader with the most views."""
    views = read_table(spark, data_root, "page_views")
    if user_id is None:
        most_active_reader = get_most_viewed(views, "user_id", 1).first()
        if most_active_reader is None:
            return create_small_dataframe(spark, [], "user_id string, page_id string")
        user_id = most_active_reader.user_id
    return get_unread_articles(
        user_id, views, deduplicate_articles(read_table(spark, data_root, "articles"))
    )
