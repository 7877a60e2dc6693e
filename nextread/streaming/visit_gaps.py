"""Maintain the minutes since each reader's previous view, handling late and out-of-order views.

With per-reader streaming state, a crawler's views would overload a single task, so earlier views are looked up in a table
partitioned by day and reader bucket instead. A second table holds each reader's latest view time and active days. A view
newer than its reader's latest needs no lookup of stored views. A late view needs only its own day and the reader's next
active day, because every stored view records the timestamp of its predecessor.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_list,
    first,
    greatest,
    lit,
    sort_array,
    to_date,
)

from nextread.operators.joins import join_lookup
from nextread.operators.views import with_time_since_last_view
from nextread.session import run_concurrently
from nextread.sources.scratch import materialize
from nextread.sources.workspace import Workspace
from nextread.streaming.runner import (
    RunningStream,
    StreamSettings,
    start_stream,
    stream_output_table,
)
from nextread.streaming.views import deduplicate_views

GAP_SCHEMA = "view_id bigint, user_id string, viewed_at timestamp, minutes_since_last bigint, previous_at timestamp"
READER_SCHEMA = "user_id string, latest_at timestamp, days array<date>"
READER_DAY = ["user_id", "day"]


def start_visit_gaps(
    views: DataFrame, workspace: Workspace, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Upsert the gap for each view with a non-null reader and timestamp; a late view also updates the next view."""
    deduped_views = deduplicate_views(
        views.where("user_id IS NOT NULL AND viewed_at IS NOT NULL"),
        "user_id",
        "viewed_at",
    )
    gaps = stream_output_table(
        workspace,
        "visit_gaps",
        GAP_SCHEMA,
        settings,
        ["view_id"],
        bucket_by="user_id",
        day_of="viewed_at",
    )
    readers = stream_output_table(
        workspace,
        "active_days",
        READER_SCHEMA,
        settings,
        ["user_id"],
        bucket_by="user_id",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        visits = materialize(
            visited_days(batch, readers.read(batch_id, readers.parts_of(batch))),
            "visited-days",
        )
        lookup_days = get_late_view_lookup_days(visits)
        stored = gaps.read(
            batch_id, gaps.parts_of(lookup_days.withColumnRenamed("day", "viewed_at"))
        )
        commits = {
            "gaps": lambda: gaps.commit(changed_gaps(batch, stored, visits), batch_id),
            "readers": partial(
                readers.commit, compute_reader_updates(visits), batch_id
            ),
        }
        run_concurrently(workspace.spark, commits)

    return RunningStream(
        start_stream(deduped_views, workspace, "visit_gaps", write_batch, settings),
        gaps,
    )


def visited_days(batch: DataFrame, readers: DataFrame) -> DataFrame:
    """Return the batch's first and last view time per reader and day, joined with the stored reader state."""
    reader_days = batch.groupBy("user_id", _view_date()).agg(
        F.min("viewed_at").alias("first_at"), F.max("viewed_at").alias("last_at")
    )
    return reader_days.join(
        readers.join(reader_days, "user_id", "left_semi"), "user_id", "left"
    )


def get_late_view_lookup_days(visits: DataFrame) -> DataFrame:
    """Return the (reader, day) pairs that contain the stored views adjacent to the batch's late views."""
    lookup_days_expr = "concat(array_intersect(days, array(day)), slice(filter(days, later -> later > day), 1, 1))"
    return (
        visits.where("first_at <= latest_at")
        .selectExpr("user_id", f"explode({lookup_days_expr}) AS day")
        .distinct()
    )


def changed_gaps(batch: DataFrame, stored: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute gaps for the batch's views and for any stored views whose predecessor has changed."""
    lookup_days = get_late_view_lookup_days(visits).withColumn("is_needed", lit(True))
    lookup_views = join_lookup(
        stored.select("*", _view_date()), lookup_days, READER_DAY, "inner"
    )
    # Views outside the lookup days are not read, so they contribute only their timestamps.
    known_times = lookup_views.selectExpr("user_id", "previous_at AS viewed_at").union(
        visits.select("user_id", "latest_at")
    )
    boundary_times = join_lookup(
        known_times.dropna().select("*", _view_date()), lookup_days, READER_DAY
    ).where("is_needed IS NULL")
    update_candidates = lookup_views.selectExpr(
        *batch.columns, "struct(previous_at) AS stored"
    )
    neighbours = update_candidates.unionByName(
        boundary_times.select("user_id", "viewed_at"), allowMissingColumns=True
    )
    combined_views = materialize(neighbours, "neighbouring-views").unionByName(
        batch, allowMissingColumns=True
    )
    return with_time_since_last_view(combined_views, "stored").where(
        "view_id IS NOT NULL AND NOT stored <=> struct(previous_at)"
    )


def compute_reader_updates(visits: DataFrame) -> DataFrame:
    """Return the updated latest view time and active days for each reader in the batch."""
    active_days = sort_array(
        array_union(collect_list("day"), coalesce(first("days"), array()))
    )
    return visits.groupBy("user_id").agg(
        F.max(greatest("last_at", "latest_at")).alias("latest_at"),
        active_days.alias("days"),
    )


def _view_date() -> Column:
    return to_date("viewed_at").alias("day")
