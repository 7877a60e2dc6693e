"""Streaming ingestion of history CSV files into typed read events."""

from functools import partial

from pyspark.sql import DataFrame

from nextread.operators.histories import get_rejected_histories, explode_histories
from nextread.session import run_concurrently
from nextread.sources.batch_table import BatchTable
from nextread.sources.deliveries import (
    ArrivingFiles,
    extract_records,
    parse_files,
    get_skipped_files,
    log_skipped_files,
)
from nextread.sources.schemas import LANDING_FILES, READER_HISTORIES
from nextread.sources.scratch import materialize, create_small_dataframe
from nextread.sources.workspace import Workspace
from nextread.streaming.runner import (
    RunningStream,
    StreamSettings,
    start_stream,
    stream_output_table,
)

SKIPPED_SCHEMA = "file_path string, fault string"


def start_history_files(
    delivery: ArrivingFiles,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Append each file's read events exactly once. Rejected records and skipped files go to separate tables."""
    empty_parsed = parse_files(
        create_small_dataframe(workspace.spark, [], LANDING_FILES)
    )
    tables = {
        name: stream_output_table(workspace, name, df.schema, settings)
        for name, df in _build_outputs(empty_parsed).items()
    }
    skipped_table = stream_output_table(
        workspace, "history_skipped", SKIPPED_SCHEMA, settings
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        parsed = materialize(delivery.parse(batch_df), "parsed-files")
        write_tasks = {
            name: partial(tables[name].commit, df, batch_no)
            for name, df in _build_outputs(parsed).items()
        }
        run_concurrently(
            workspace.spark,
            {
                **write_tasks,
                "skipped": partial(report_skipped, skipped_table, parsed, batch_no),
            },
        )

    query = start_stream(
        delivery.files, workspace, "history_files", write_batch, settings
    )
    return RunningStream(query, tables["history_reads"])


def report_skipped(report: BatchTable, parsed: DataFrame, batch_no: int) -> None:
    """Append the batch's skipped files to ``report`` and log them as warnings, excluding files already reported."""
    report.commit(
        get_skipped_files(parsed).join(
            report.read(before=batch_no), "file_path", "left_anti"
        ),
        batch_no,
    )
    log_skipped_files(report.read_batch(batch_no))


def _build_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
    records = extract_records(parsed, READER_HISTORIES)
    return {
        "history_reads": explode_histories(records, "file_path", "user_id").drop(
            "minutes_since_last"
        ),
        "history_quarantine": get_rejected_histories(records),
    }
