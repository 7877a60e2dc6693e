"""Incrementally update the catalogue and enriched page views as article files and views arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextread.columns import CATEGORY_COLUMNS
from nextread.operators.articles import filter_viewed_articles, parse_catalogue
from nextread.operators.interests import with_article_features
from nextread.plans.ingest import upsert_newer
from nextread.sources.batch_table import BatchTable
from nextread.sources.deliveries import ArrivingFiles, extract_records, latest_versions
from nextread.sources.schemas import ARTICLES
from nextread.sources.scratch import materialize, create_small_dataframe
from nextread.sources.workspace import Workspace
from nextread.streaming.history_files import SKIPPED_SCHEMA, report_skipped
from nextread.streaming.runner import (
    RunningStream,
    StreamSettings,
    start_stream,
    stream_output_table,
)
from nextread.streaming.views import deduplicate_views


def start_live_views(
    views: DataFrame,
    delivery: ArrivingFiles,
    catalogue: BatchTable,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Merge incoming article files into the catalogue, and upsert page views enriched with catalogue data.

    Views of pages missing from the catalogue are kept. Whenever a version of a page arrives, all of its views are
    re-enriched. Views are bucketed by page, so only the buckets of delivered pages are re-read. Both inputs run
    as one stream with one checkpoint, and that stream must be the catalogue's only writer.
    """
    deduped_views = deduplicate_views(
        views.where("page_id IS NOT NULL"), "user_id", "page_id", "viewed_at"
    )
    empty_views = create_small_dataframe(workspace.spark, [], deduped_views.schema)
    schema = enrich_views(
        empty_views, create_small_dataframe(workspace.spark, [], catalogue.schema)
    ).schema
    views_table = stream_output_table(
        workspace, "live_views", schema, settings, ["view_id"], bucket_by="page_id"
    )
    skipped_table = stream_output_table(
        workspace, "articles_skipped", SKIPPED_SCHEMA, settings
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            delivery.parse(batch_df.where("file_path IS NOT NULL")), "parsed-files"
        )
        report_skipped(skipped_table, parsed, batch_id)
        latest_articles = materialize(
            latest_versions(extract_records(parsed, ARTICLES), "page"),
            "latest-versions",
        )
        # Use all delivered pages, not just changed ones: on a batch replay, the catalogue may already be merged.
        delivered_pages = latest_articles.select(col("page").alias("page_id"))
        if affected_partitions := views_table.parts_of(delivered_pages):
            upsert_newer(catalogue, latest_articles)
        stale_views = views_table.read(batch_id, affected_partitions).join(
            delivered_pages, "page_id", "left_semi"
        )
        views_to_enrich = (
            batch_df.where("file_path IS NULL")
            .select(*deduped_views.columns)
            .union(stale_views.select(*deduped_views.columns))
        )
        views_table.commit(enrich_views(views_to_enrich, catalogue.read()), batch_id)

    combined_stream = deduped_views.unionByName(
        delivery.files, allowMissingColumns=True
    )
    return RunningStream(
        start_stream(combined_stream, workspace, "live_views", write_batch, settings),
        views_table,
    )


def enrich_views(views: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Enrich each view with its article's categories and age, and the source file of that article version."""
    articles = parse_catalogue(
        filter_viewed_articles(catalogue_df, views), keep=["file_path"]
    )
    return with_article_features(
        views, articles, "viewed_at", [*CATEGORY_COLUMNS, "file_path"]
    ).select(
        *views.columns,
        "in_catalogue",
        *CATEGORY_COLUMNS,
        "gap_days",
        col("file_path").alias("article_file"),
    )
