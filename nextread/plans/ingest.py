"""Ingestion jobs: parse delivered CSV files into typed records, build input tables and upsert into stored tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from nextread.operators.few_keys import deduplicate_by_key, split_candidate_duplicates
from nextread.operators.ordering import with_row_number
from nextread.session import run_concurrently
from nextread.sources.batch_table import BatchTable
from nextread.sources.csv_files import parse_csv_files
from nextread.sources.deliveries import (
    extract_records,
    latest_versions,
    rename_headers,
    find_superseded_records,
    require_headers,
    get_skipped_files,
    log_skipped_files,
)
from nextread.sources.schemas import TABLE_SCHEMAS
from nextread.sources.scratch import materialize, scratch_scope
from nextread.sources.tables import required_columns
from nextread.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Key column of each table that supports upserts: an incoming record replaces the row with the same ID.
ID_COLUMNS = {"articles": "page", "reader_histories": "user_id"}
STORED_FOLDERS = {"articles": "catalogue", "reader_histories": "histories"}
CONVERTED_ROOT = "raw"

CsvSource = str | Sequence[str]
Headers = Mapping[str, str] | None


def ingest_delivery(
    workspace: Workspace, parsed_files: DataFrame, table: str
) -> DataFrame:
    """Return the records of a delivery's readable files, cast to the schema of ``table``. Report skipped files."""
    return _extract_records_and_report_skipped(
        workspace, materialize(parsed_files, "parsed-files"), table
    )


def ingest_files(
    workspace: Workspace, source: CsvSource, table: str, headers: Headers = None
) -> DataFrame:
    """Run ``ingest_delivery`` on a directory, glob or list of paths. ``headers`` maps header names to columns."""
    return ingest_delivery(
        workspace,
        rename_headers(parse_csv_files(workspace.spark, source), headers),
        table,
    )


@scratch_scope()
def convert_csv_inputs(
    workspace: Workspace, sources: Mapping[str, CsvSource], headers: Headers = None
) -> str:
    """Convert the input tables from CSV to Parquet in the workspace and return the resulting data root.

    Raises before writing anything if a required column is missing from all of a table's files. Records are deduplicated
    by ID, keeping the last by arrival time, path and position. Validation records are numbered by path and position.
    """
    spark = workspace.spark

    def parse_table(table: str) -> DataFrame:
        parsed_df = rename_headers(
            parse_csv_files(spark, sources[table], stored=True), headers
        )
        require_headers(
            parsed_df,
            [name for name in required_columns(table) if name != "line_no"],
            table,
        )
        return parsed_df

    def convert_table(table: str) -> None:
        records_df = _extract_records_and_report_skipped(
            workspace, parsed_by_table[table], table
        )
        output_df = (
            _deduplicate_and_report_rejected(workspace, records_df, table)
            if table in ID_COLUMNS
            else number_lines(records_df)
        )
        workspace.write(
            f"{CONVERTED_ROOT}/{table}.parquet",
            output_df.select(*TABLE_SCHEMAS[table].names),
        )

    parsed_by_table = run_concurrently(
        spark, {table: partial(parse_table, table) for table in sources}
    )
    run_concurrently(spark, {table: partial(convert_table, table) for table in sources})
    return workspace.path(CONVERTED_ROOT)


def number_lines(records: DataFrame) -> DataFrame:
    """Set ``line_no`` to each record's row number, ordered by file path and position within the file."""
    numbered_df = with_row_number(
        materialize(records, "records"), [], [col("file_path"), col("record_no")]
    )
    return numbered_df.withColumn("line_no", col("place")).drop("place")


def get_stored_table(workspace: Workspace, table: str) -> BatchTable:
    """Return the catalogue or histories table, with lineage columns for each updated row's file and arrival time."""
    lineage_fields = [
        StructField("file_path", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
    schema = StructType([*TABLE_SCHEMAS[table], *lineage_fields])
    return BatchTable(
        workspace.spark,
        workspace.path(STORED_FOLDERS[table]),
        schema,
        keys=[ID_COLUMNS[table]],
    )


@scratch_scope()
def start_table(workspace: Workspace, table: str, rows: DataFrame) -> BatchTable:
    """Commit ``rows`` as the initial batch of the catalogue or histories table, unless it already has batches."""
    target_table = get_stored_table(workspace, table)
    key = ID_COLUMNS[table]
    if not target_table.batches():
        initial_df = rows.selectExpr(
            "*", "string(NULL) AS file_path", "timestamp(NULL) AS arrived_at"
        )
        target_table.commit(
            deduplicate_by_key(initial_df.where(col(key).isNotNull()), key), 0
        )
    return target_table


@scratch_scope()
def merge_delivery(
    workspace: Workspace, parsed_files: DataFrame, table: str = "articles"
) -> DataFrame:
    """Upsert a delivery into the stored catalogue or histories and return that table.

    Skipped files, records without an ID and superseded records are reported.
    """
    target_table = get_stored_table(workspace, table)
    upsert_newer(
        target_table,
        _deduplicate_and_report_rejected(
            workspace, ingest_delivery(workspace, parsed_files, table), table
        ),
    )
    return target_table.read()


def upsert_newer(target_table: BatchTable, updates: DataFrame) -> None:
    """Upsert the records in ``updates`` (one per ID) that are new or arrived after the stored version.

    The upsert is idempotent, and a late delivery never overwrites newer rows. The commit is atomic: readers see the
    previous state of the table until the new batch is complete.
    """
    version_key = struct("arrived_at", "file_path")
    stored_versions_df = (
        target_table.read()
        .where("file_path IS NOT NULL")
        .select(*target_table.keys, version_key.alias("stored"))
    )
    joined_df = updates.join(stored_versions_df, list(target_table.keys), "left")
    newer_df = joined_df.where(col("stored").isNull() | (version_key > col("stored")))
    target_table.commit(newer_df, 1 + max(target_table.batches(), default=0))


def _extract_records_and_report_skipped(
    workspace: Workspace, parsed_files: DataFrame, table: str
) -> DataFrame:
    log_skipped_files(
        workspace.write(f"ingest/{table}_skipped", get_skipped_files(parsed_files))
    )
    return extract_records(parsed_files, TABLE_SCHEMAS[table])


def _deduplicate_and_report_rejected(
    workspace: Workspace, records: DataFrame, table: str
) -> DataFrame:
    """Return the latest record per ID. Write rejected records, except its exact duplicates, with their ``reason``."""
    key = ID_COLUMNS[table]
    unique_df, candidate_duplicates_df = split_candidate_duplicates(
        records.where(col(key).isNotNull()), key
    )
    candidate_duplicates_df = materialize(candidate_duplicates_df, "repeated-ids")
    latest_df = materialize(
        latest_versions(candidate_duplicates_df, key), "latest-versions"
    )
    superseded_df = find_superseded_records(
        candidate_duplicates_df, latest_df, key
    ).withColumn("reason", lit("replaced"))
    missing_id_df = records.where(col(key).isNull()).withColumn(
        "reason", lit("missing_id")
    )
    rejected_df = workspace.write(
        f"ingest/{table}_left_out", superseded_df.unionByName(missing_id_df)
    )
    for reason, n_records in rejected_df.groupBy("reason").count().collect():
        logger.warning("left out %d record(s) of %s as %s", n_records, table, reason)
    return unique_df.unionByName(latest_df)
