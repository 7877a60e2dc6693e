"""Serve recommendations for a stream of requests."""

from pyspark.sql import DataFrame

from nextread.operators.responses import (
    HEADER_SCHEMA,
    LINE_SCHEMA,
    build_response_headers,
)
from nextread.plans.prediction import Service
from nextread.sources.batch_table import BatchTable
from nextread.sources.workspace import Workspace
from nextread.streaming.runner import (
    RunningStream,
    StreamSettings,
    deduplicate_stream,
    start_stream,
    stream_output_table,
)


def recommendations_table(
    workspace: Workspace, settings: StreamSettings = StreamSettings()
) -> BatchTable:
    """Return the output table with one row per streamed request and recommended article."""
    return stream_output_table(workspace, "response_lines", LINE_SCHEMA, settings)


def start_responses(
    requests: DataFrame,
    service: Service,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Append exactly one response per ``request_id``, regardless of retries. Lines are committed before the header.

    Each request is served by the model that was active at request time, which is resolved again for every batch. The
    service caches its ranked lists across batches, so a batch needs only a few lookups and no scoring.
    """
    headers_table = stream_output_table(workspace, "responses", HEADER_SCHEMA, settings)
    lines_table = recommendations_table(workspace, settings)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        assigned_requests = service.assign_models(batch_df)
        lines_table.commit(service.response_lines(assigned_requests), batch_id)
        headers_table.commit(
            build_response_headers(assigned_requests, lines_table.read_batch(batch_id)),
            batch_id,
        )

    deduped_requests = deduplicate_stream(requests, "request_id")
    return RunningStream(
        start_stream(deduped_requests, workspace, "responses", write_batch, settings),
        headers_table,
    )
