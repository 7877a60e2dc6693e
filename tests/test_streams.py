"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from nextread.columns import CATEGORY_COLUMNS
from nextread.models.trees import Ensemble, Node
from nextread.operators.responses import build_response_summaries
from nextread.plans.ingest import merge_delivery, start_table
from nextread.plans.prediction import Service
from nextread.plans.training import model_store
from nextread.queries import streams_sql
from nextread.queries.engagement_sql import AGED_VIEWS_SQL
from nextread.queries.streams import stream_live_catalogue
from nextread.queries.upstream import build_feature_plan, create_serving_workspace
from nextread.sources.csv_files import watch_folder
from nextread.sources.deliveries import parse_files
from nextread.sources.model_store import TreeTableModelSource
from nextread.sources.schemas import ARTICLES, LANDING_FILES, READER_HISTORIES
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import read_table, stream_delivery, stream_table
from nextread.sources.workspace import Workspace
from nextread.streaming import visit_gaps
from nextread.streaming.history_files import start_history_files
from nextread.streaming.live_catalogue import start_live_views
from nextread.streaming.requests import start_responses, recommendations_table
from nextread.streaming.runner import StreamSettings
from nextread.streaming.views import (
    start_category_profiles,
    start_hourly_activity,
    start_view_features,
)
from nextread.streaming.visit_gaps import changed_gaps, start_visit_gaps
from tests.awkward_tables import csv_text, read_table_rows, write_table
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_tuples
from tests.test_ingest import write_merged_table

CONTINUOUS = StreamSettings(interval="0 seconds")


@pytest.fixture(autouse=True)
def few_partitions(with_settings):
    with_settings({"spark.sql.shuffle.partitions": "2"})


def view(
    view_id: int,
    user_id: str | None = None,
    page_id: str | None = None,
    viewed_at: datetime | None = None,
) -> tuple:
    return view_id, user_id, None, None, page_id, viewed_at, *[None] * 5


def simulate_batch_crash(root: Path, batch_id: int, half_written: bool) -> None:
    """Delete a batch's checkpoint commit files and, if ``half_written`` is set, its ``_SUCCESS`` markers."""
    markers = list(root.glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert markers
    if half_written:
        markers += root.glob(f"streams/*/batch-{batch_id}/_SUCCESS")
    for marker in markers:
        marker.unlink()


@pytest.fixture
def run_in_pieces(spark, awkward_root, tmp_path):
    """Return a runner that streams each table as four files of randomly ordered rows, simulating two crashes."""

    def run(table: str, start_stream, *other_tables: str):
        tables = {
            name: [tuple(row.values()) for row in read_table_rows(awkward_root, name)]
            for name in (table, *other_tables)
        }
        for rows in tables.values():
            random.Random(1).shuffle(rows)
        for batch_ids in ([0], [1, 2], [3]):
            if batch_ids[0]:
                simulate_batch_crash(
                    tmp_path / "out", batch_ids[0] - 1, half_written=batch_ids[0] == 3
                )
            for batch_id in batch_ids:
                for name, rows in tables.items():
                    write_table(
                        tmp_path / f"{name}.parquet" / f"{batch_id}.parquet",
                        name,
                        rows[batch_id::4],
                    )
            stream_df = stream_table(spark, str(tmp_path), table, files_per_batch=1)
            stream = start_stream(stream_df, Workspace(spark, tmp_path / "out"))
            result_df = stream.finish()
        assert stream.table.batches() == [0, 1, 2, 3]
        return result_df

    return run


@pytest.fixture
def catalogue(spark, awkward_root):
    return partial(read_table, spark, awkward_root, "articles")


@pytest.fixture(scope="module")
def serving(spark, awkward_root) -> Workspace:
    return create_serving_workspace(build_feature_plan(spark, awkward_root))


def test_view_features(run_in_pieces, awkward_root, catalogue):
    result_df = run_in_pieces(
        "page_views",
        lambda views_df, workspace: start_view_features(views_df, catalogue, workspace),
    )
    assert_same_rows(
        result_df, run_duckdb_query(awkward_root, streams_sql.STREAM_VIEW_FEATURES_SQL)
    )


def test_visit_gaps(run_in_pieces, awkward_root):
    result_df = run_in_pieces("page_views", start_visit_gaps).drop("previous_at")
    assert_same_rows(
        result_df, run_duckdb_query(awkward_root, streams_sql.STREAM_VISIT_GAPS_SQL)
    )


def test_visit_gaps_write_only_changed_rows(spark, tmp_path):
    minutes_by_batch = [[0, 10], [40], [], [4]]
    expected_by_batch = [[(0, 0), (10, 10)], [(40, 30)], [], [(4, 4), (10, 6)]]
    for batch_id, minutes in enumerate(minutes_by_batch):
        rows = [
            (minute, "u", *[None] * 3, datetime(2024, 3, 1, 0, minute), *[None] * 5)
            for minute in minutes
        ]
        write_table(
            tmp_path / "page_views.parquet" / f"{batch_id}.parquet", "page_views", rows
        )
        stream = start_visit_gaps(
            stream_table(spark, str(tmp_path), "page_views"), Workspace(spark, tmp_path)
        )
        stream.finish()
        assert (
            to_sorted_tuples(
                stream.table.read_batch(batch_id), "view_id", "minutes_since_last"
            )
            == expected_by_batch[batch_id]
        )


def test_late_view_prunes_partitions_by_bucket_and_day_even_after_snapshot(
    spark, tmp_path, monkeypatch
):
    scanned_partitions = []

    def changed_gaps_spy(batch, stored, visits):
        scanned_partitions.append(
            sorted(tuple(path.split("/")[-3:-1]) for path in stored.inputFiles())
        )
        return changed_gaps(batch, stored, visits)

    monkeypatch.setattr(visit_gaps, "changed_gaps", changed_gaps_spy)
    backfill = [
        view(-100 * day - reader, str(reader), None, datetime(2024, 3, day))
        for day in (1, 2, 5, 9)
        for reader in range(12)
    ]
    late_batches = [
        [view(minute, "0", None, datetime(2024, 3, 2, 0, minute))]
        for minute in (30, 20, 10)
    ]
    for batch_id, rows in enumerate(
        [backfill, *late_batches, [view(99, "0", None, datetime(2024, 3, 9, 1))]]
    ):
        write_table(
            tmp_path / "page_views.parquet" / f"{batch_id}.parquet", "page_views", rows
        )
    views_df = stream_table(spark, str(tmp_path), "page_views", files_per_batch=1)
    gaps_df = start_visit_gaps(
        views_df, Workspace(spark, tmp_path), StreamSettings(batches_per_snapshot=2)
    ).finish()

    gap_by_view_id = dict(to_sorted_tuples(gaps_df, "view_id", "minutes_since_last"))
    assert [gap_by_view_id[view_id] for view_id in (10, 20, 30, -500, 99)] == [
        10,
        10,
        10,
        3 * 1440 - 30,
        60,
    ]
    bucket = scanned_partitions[1][0][1].removeprefix("part=20240302-")
    view_partition = f"part=20240302-{bucket}"
    next_partition = f"part=20240305-{bucket}"
    assert scanned_partitions[3:] == [
        [
            ("batch-0", next_partition),
            ("batch-1", next_partition),
            ("batch-2", view_partition),
            ("snapshot-1", view_partition),
        ],
        [],
    ]
    with pytest.raises(ValueError, match="was not written with 8 buckets"):
        start_visit_gaps(
            views_df, Workspace(spark, tmp_path), StreamSettings(n_buckets=8)
        )


def test_running_stream_picks_up_merged_articles(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    catalogue = start_table(
        workspace,
        "articles",
        create_small_dataframe(spark, [("old", *[None] * 6)], ARTICLES),
    )
    write_table(
        tmp_path / "page_views.parquet" / "0.parquet",
        "page_views",
        [view(1, page_id="old")],
    )
    stream = start_view_features(
        stream_table(spark, str(tmp_path), "page_views"),
        catalogue.read,
        workspace,
        CONTINUOUS,
    )
    try:
        stream.query.processAllAvailable()
        merge_delivery(
            workspace,
            parse_files(
                create_small_dataframe(
                    spark, [("a.csv", None, "page\nnew")], LANDING_FILES
                )
            ),
        )
        add_file_atomically(tmp_path, "page_views", [view(2, page_id="new")])
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert to_sorted_tuples(stream.table.read(), "page_id") == [("new",), ("old",)]


def add_file_atomically(root: Path, table: str, rows: list[tuple]) -> None:
    """Add a file to a streaming source table by atomic rename, so the stream never reads a partial file."""
    write_table(root / "incoming.parquet", table, rows)
    (root / "incoming.parquet").rename(root / f"{table}.parquet" / "incoming.parquet")


def expected_enriched_views(data_root: str, output_dir: Path) -> list[dict]:
    file_by_page_id = write_merged_table(data_root, "articles", "articles", output_dir)
    (output_dir / "page_views.parquet").symlink_to(
        Path(data_root, "page_views.parquet")
    )
    columns = f"view_id, user_id, page_id, in_catalogue IS TRUE AS in_catalogue, {', '.join(CATEGORY_COLUMNS)}, gap_days"
    rows = run_duckdb_query(
        output_dir,
        f"SELECT {columns} FROM ({AGED_VIEWS_SQL}) WHERE page_id IS NOT NULL",
    )
    return [row | {"article_file": file_by_page_id.get(row["page_id"])} for row in rows]


@pytest.mark.parametrize("root", ["small_root", "empty_root"])
def test_live_catalogue(spark, request, root, tmp_path):
    data_root = request.getfixturevalue(root)
    assert_same_rows(
        stream_live_catalogue(spark, data_root),
        expected_enriched_views(data_root, tmp_path),
    )


def test_views_are_updated_for_late_arriving_articles(
    spark, run_in_pieces, awkward_root, catalogue, tmp_path
):
    def start_stream(views_df, workspace):
        delivery = stream_delivery(spark, str(tmp_path), "articles", files_per_batch=1)
        return start_live_views(
            views_df,
            delivery,
            start_table(workspace, "articles", catalogue()),
            workspace,
        )

    result_df = run_in_pieces("page_views", start_stream, "landing_files").drop(
        "viewed_at"
    )
    assert_same_rows(
        result_df, expected_enriched_views(awkward_root, tmp_path / "merged")
    )
    assert spark.read.parquet(f"{tmp_path}/out/streams/articles_skipped/*").count() == 4


def test_category_profiles(run_in_pieces, awkward_root, catalogue):
    profiles_df = run_in_pieces(
        "page_views",
        lambda views_df, workspace: start_category_profiles(
            views_df, catalogue, workspace
        ),
    )
    result_df = profiles_df.dropna(subset="category")
    assert_same_rows(
        result_df,
        run_duckdb_query(awkward_root, streams_sql.STREAM_CATEGORY_PROFILES_SQL),
    )


def test_hourly_activity(run_in_pieces, awkward_root):
    result_df = run_in_pieces("page_views", start_hourly_activity)
    assert_same_rows(
        result_df,
        run_duckdb_query(awkward_root, streams_sql.STREAM_HOURLY_ACTIVITY_SQL),
    )


def test_views_are_deduplicated_regardless_of_arrival_delay(spark, tmp_path):
    viewed_at = datetime(2024, 3, 1)
    for batch_id, deliveries in enumerate(
        [[(1, 1), (1, 1)], [(2, 20), (1, 1)], [(2, 20), (1, 1), (3, 1)]]
    ):
        rows = [
            (view_id, *[None] * 4, viewed_at, *[None] * 4, datetime(2024, 3, day))
            for view_id, day in deliveries
        ]
        write_table(
            tmp_path / "page_views.parquet" / f"{batch_id}.parquet", "page_views", rows
        )
        views_df = stream_table(spark, str(tmp_path), "page_views")
        hourly_df = start_hourly_activity(views_df, Workspace(spark, tmp_path)).finish()
    assert to_sorted_tuples(hourly_df) == [(viewed_at, 3, 0)]


def test_responses(spark, run_in_pieces, awkward_root, serving, tmp_path):
    service = Service(serving, TreeTableModelSource(spark, awkward_root))
    headers_df = run_in_pieces(
        "rec_requests",
        lambda requests_df, workspace: start_responses(requests_df, service, workspace),
    )
    recommendations_df = recommendations_table(
        Workspace(spark, tmp_path / "out")
    ).read()
    responses_df = build_response_summaries(headers_df, recommendations_df).drop(
        "model_version"
    )
    assert_same_rows(
        responses_df,
        run_duckdb_query(awkward_root, streams_sql.STREAM_ANSWER_REQUESTS_SQL),
    )


def test_running_stream_uses_promoted_model_only_from_promotion_time(
    spark, serving, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    promoted_at = datetime(2024, 4, 16, 12)
    user_id = serving.read("training/train").first().user_id

    def promote_model(score: float, effective_from: datetime | None) -> None:
        store = model_store(workspace)
        store.set_alias(
            "champion",
            store.save(Ensemble([[Node(leaf_value=score)]]), None, {}),
            effective_from,
        )

    promote_model(1.0, None)
    write_table(
        tmp_path / "rec_requests.parquet" / "0.parquet",
        "rec_requests",
        [(0, promoted_at - timedelta(1), user_id, 1, 0.0)],
    )
    requests_df = stream_table(spark, str(tmp_path), "rec_requests")
    stream = start_responses(
        requests_df, Service(serving, model_store(workspace)), workspace, CONTINUOUS
    )
    try:
        stream.query.processAllAvailable()
        promote_model(2.0, promoted_at.replace(tzinfo=UTC))
        request_ages = {
            0: timedelta(1),
            1: timedelta(400),
            2: timedelta(microseconds=1),
            3: timedelta(0),
        }
        add_file_atomically(
            tmp_path,
            "rec_requests",
            [
                (request_id, promoted_at - age, user_id, 1, 0.0)
                for request_id, age in request_ages.items()
            ],
        )
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    responses = to_sorted_tuples(
        stream.table.read(), "request_id", "model_version", "best_score"
    )
    assert responses == [(0, "1", 1.0), (1, "1", 1.0), (2, "1", 1.0), (3, "2", 2.0)]


@pytest.mark.parametrize("max_whole_bytes", [10**6, 0], ids=["whole", "in splits"])
def test_landing_files_are_ingested_exactly_once(spark, tmp_path, max_whole_bytes):
    def write_history_file(name: str, *readers: tuple) -> None:
        rows = [
            (user_id, "member", 2, "a,b", timestamps, "0,0", "0,0", "0,0", "1,1", "")
            for user_id, timestamps in readers
        ]
        (tmp_path / "in" / name).write_text(csv_text(READER_HISTORIES.names, rows))

    def run_stream() -> list[tuple]:
        stream = start_history_files(
            watch_folder(spark, f"{tmp_path}/in", max_whole_bytes),
            Workspace(spark, tmp_path),
        )
        return to_sorted_tuples(stream.finish(), "user_id", "read_no")

    (tmp_path / "in").mkdir()
    write_history_file("1.csv", ("u", "1,2"), ("uneven", "1"), ("", "1,2"))
    assert run_stream() == [("u", 1), ("u", 2)]

    simulate_batch_crash(tmp_path, 0, half_written=True)
    write_history_file("2 [100%].csv", ("u", "3,4"))
    write_history_file("3.txt", ("ignored", "3,4"))
    # This file is intentionally truncated.
    (tmp_path / "in" / "4.csv").write_text('user_id\n"cut')
    (tmp_path / "in" / "5.csv").touch()
    assert run_stream() == [("u", 1), ("u", 1), ("u", 2), ("u", 2)]
    (tmp_path / "in" / "6.csv").touch()
    assert len(run_stream()) == 4
    quarantine_df = spark.read.parquet(f"{tmp_path}/streams/history_quarantine/*")
    skipped_df = spark.read.parquet(f"{tmp_path}/streams/history_skipped/*")
    assert to_sorted_tuples(quarantine_df, "user_id", "reason") == [
        (None, "missing_reader"),
        ("uneven", "uneven_lists"),
    ]
    assert to_sorted_tuples(skipped_df, "fault") == [
        ("empty",),
        ("empty",),
        ("ends_inside_quote",),
    ]
