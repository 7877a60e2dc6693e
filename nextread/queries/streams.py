"""Streaming queries. Each runs a job over all available input and returns the job's output table."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextread.operators.responses import build_response_summaries
from nextread.plans.ingest import start_table
from nextread.plans.prediction import Service, parse_highest_version
from nextread.plans.training import model_store
from nextread.queries.upstream import build_feature_plan, create_serving_workspace
from nextread.sources.deliveries import ARTICLE_FOLDER, HISTORY_FOLDER
from nextread.sources.model_store import (
    CHAMPION,
    STAGING,
    ModelSource,
    TreeTableModelSource,
)
from nextread.sources.tables import read_table, stream_delivery, stream_table
from nextread.sources.workspace import Workspace
from nextread.streaming.history_files import start_history_files
from nextread.streaming.live_catalogue import start_live_views
from nextread.streaming.requests import start_responses, recommendations_table
from nextread.streaming.views import (
    start_category_profiles,
    start_hourly_activity,
    start_view_features,
)
from nextread.streaming.visit_gaps import start_visit_gaps

PROMOTION_TIME = datetime(2024, 4, 16, tzinfo=UTC)


def stream_history_files(spark: SparkSession, data_root: str) -> DataFrame:
    """Parse incoming history files into typed read events, processing each file exactly once."""
    file_stream = stream_delivery(spark, data_root, HISTORY_FOLDER)
    return start_history_files(file_stream, Workspace.temporary(spark)).finish()


def stream_view_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Enrich incoming views with time features, article categories and article age."""
    views = stream_table(spark, data_root, "page_views")
    load_articles = partial(read_table, spark, data_root, "articles")
    return start_view_features(
        views, load_articles, Workspace.temporary(spark)
    ).finish()


def stream_visit_gaps(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the minutes since each reader's previous view, correcting for late and out-of-order events."""
    views = stream_table(spark, data_root, "page_views")
    return (
        start_visit_gaps(views, Workspace.temporary(spark)).finish().drop("previous_at")
    )


def stream_category_profiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Incrementally update reader interest profiles by state, region and theme from the view stream."""
    views = stream_table(spark, data_root, "page_views")
    load_articles = partial(read_table, spark, data_root, "articles")
    return (
        start_category_profiles(views, load_articles, Workspace.temporary(spark))
        .finish()
        .where("category IS NOT NULL")
    )


def stream_hourly_activity(spark: SparkSession, data_root: str) -> DataFrame:
    """Aggregate views and reading time by event-time hour, including late-arriving rows."""
    return start_hourly_activity(
        stream_table(spark, data_root, "page_views"), Workspace.temporary(spark)
    ).finish()


def stream_live_catalogue(spark: SparkSession, data_root: str) -> DataFrame:
    """Join each view to the latest version of its article while streaming both views and article files."""
    workspace = Workspace.temporary(spark)
    catalogue = start_table(
        workspace, "articles", read_table(spark, data_root, "articles")
    )
    views = stream_table(spark, data_root, "page_views")
    file_stream = stream_delivery(spark, data_root, ARTICLE_FOLDER)
    return (
        start_live_views(views, file_stream, catalogue, workspace)
        .finish()
        .drop("viewed_at")
    )


def stream_answer_requests(spark: SparkSession, data_root: str) -> DataFrame:
    """Return exactly one response per incoming request, deduplicating retries."""
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    return _run_request_stream(
        workspace, data_root, TreeTableModelSource(spark, data_root)
    ).drop("model_version")


def stream_champion_promotion(
    spark: SparkSession, data_root: str, promoted_at: datetime = PROMOTION_TIME
) -> DataFrame:
    """Serve each request once, using the champion model before ``promoted_at`` and the staging model from then on."""
    workspace = create_serving_workspace(build_feature_plan(spark, data_root))
    store = model_store(workspace)
    for alias, effective_from in ((CHAMPION, None), (STAGING, promoted_at)):
        model = TreeTableModelSource(spark, data_root).find(alias)
        store.set_alias(CHAMPION, model and store.adopt(model), effective_from)
    responses = _run_request_stream(workspace, data_root, store)
    return responses.withColumn(
        "model_version", parse_highest_version(col("model_version"))
    )


def _run_request_stream(
    workspace: Workspace, data_root: str, model_source: ModelSource
) -> DataFrame:
    requests = stream_table(workspace.spark, data_root, "rec_requests")
    headers = start_responses(
        requests, Service(workspace, model_source), workspace
    ).finish()
    return build_response_summaries(headers, recommendations_table(workspace).read())
