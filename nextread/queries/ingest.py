"""Queries that audit and ingest CSV landing files and merge them into the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from nextread.plans.ingest import ingest_delivery, merge_delivery, start_table
from nextread.queries.upstream import parse_landing_files
from nextread.sources.csv_tables import read_written_csv, write_csv
from nextread.sources.deliveries import ARTICLE_FOLDER, HISTORY_FOLDER, audit_delivery
from nextread.sources.schemas import ARTICLES, READER_HISTORIES
from nextread.sources.scratch import new_scratch_path
from nextread.sources.tables import read_table
from nextread.sources.workspace import Workspace


def landing_file_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Report each landing file as read, skipped or ignored, with record and column details for those read."""
    return audit_delivery(
        read_table(spark, data_root, "landing_files"), [ARTICLE_FOLDER, HISTORY_FOLDER]
    )


def ingest_article_files(spark: SparkSession, data_root: str) -> DataFrame:
    """Ingest all readable article files into a single table."""
    delivery = parse_landing_files(spark, data_root, ARTICLE_FOLDER)
    return ingest_delivery(Workspace.temporary(spark), delivery, "articles").select(
        "file_path", *ARTICLES.names
    )


def ingest_history_files(spark: SparkSession, data_root: str) -> DataFrame:
    """Ingest all readable history files into a single typed table."""
    delivery = parse_landing_files(spark, data_root, HISTORY_FOLDER)
    records = ingest_delivery(Workspace.temporary(spark), delivery, "reader_histories")
    return records.select("file_path", *READER_HISTORIES.names)


def merge_article_updates(spark: SparkSession, data_root: str) -> DataFrame:
    """Upsert the article landing files into the catalogue, keeping the latest version of each page."""
    workspace = Workspace.temporary(spark)
    start_table(workspace, "articles", read_table(spark, data_root, "articles"))
    delivery = parse_landing_files(spark, data_root, ARTICLE_FOLDER)
    return merge_delivery(workspace, delivery).select(*ARTICLES.names, "file_path")


def articles_csv_round_trip(spark: SparkSession, data_root: str) -> DataFrame:
    """Write the catalogue to CSV and read it back. The round trip must preserve all text."""
    csv_dir = new_scratch_path(spark, "articles-csv")
    write_csv(read_table(spark, data_root, "articles"), csv_dir)
    return read_written_csv(spark, csv_dir, ARTICLES)
