"""End-to-end tests that run the jobs in sequence through the CLI against a shared workspace."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from nextread.cli import main
from nextread.columns import MODEL_INPUTS
from nextread.plans.evaluation import HITS_TABLE
from nextread.plans.full_run import RUN_INPUT_TABLES, summarize_reader_outcomes
from nextread.plans.ingest import CONVERTED_ROOT, get_stored_table
from nextread.plans.prediction import RECOMMENDATIONS_TABLE, RESPONSES_TABLE
from nextread.plans.training import model_store, get_training_table_name
from nextread.queries.evaluation_sql import (
    EVALUATE_HIT_RATE_SQL,
    HOLDOUT_GROUND_TRUTH_SQL,
)
from nextread.queries.features_sql import BUILD_FEATURE_TABLES_SQL, PREPARE_READS_SQL
from nextread.queries.prediction_sql import RECOMMEND_ALL_READERS_SQL
from nextread.queries.profiling_sql import VIEWS_PER_DAY_SQL
from nextread.sources.model_store import ModelUnreadableError
from nextread.sources.workspace import MissingTableError, Workspace
from tests.awkward_tables import csv_text, read_table_rows
from tests.support import assert_same_rows, rows_of, run_duckdb_query, to_sorted_tuples


def run(command: str, workspace: Workspace, data_root: str | None = None) -> None:
    main(
        [
            *command.split(),
            "--workspace",
            workspace.root,
            *(["--data", data_root] if data_root else []),
        ]
    )


@pytest.fixture(scope="module")
def trained(spark, small_root, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, tmp_path_factory.mktemp("trained"))
    run("run --n-trees 6 --learning-rate 0.5", workspace, small_root)
    return workspace


@pytest.fixture
def workspace(spark, trained, tmp_path) -> Workspace:
    return Workspace(spark, shutil.copytree(trained.root, tmp_path / "workspace"))


def test_pipeline_recommendations_match_saved_model_ranking(
    spark, trained, small_root, tmp_path
):
    for name in ("reader_histories", "articles", "holdout_reads"):
        (tmp_path / f"{name}.parquet").symlink_to(Path(small_root, f"{name}.parquet"))
    saved_trees = spark.read.parquet(trained.path("models/version-1/trees"))
    saved_trees.withColumn("model_alias", lit("champion")).write.parquet(
        str(tmp_path / "ranker_trees.parquet")
    )

    # Decimal addition is order-independent, so tied scores stay tied in SQL.
    recommendations_sql, hit_rate_sql = (
        sql.replace("sum(leaf_value)", "sum(leaf_value::DECIMAL(38, 20))::DOUBLE")
        for sql in (RECOMMEND_ALL_READERS_SQL, EVALUATE_HIT_RATE_SQL)
    )
    assert_same_rows(
        trained.read(RECOMMENDATIONS_TABLE),
        run_duckdb_query(tmp_path, recommendations_sql),
    )
    assert [model_store(trained).recorded(1, "holdout_metrics")] == run_duckdb_query(
        tmp_path, hit_rate_sql
    )


def test_saved_model_has_model_card_and_metrics(trained):
    store = model_store(trained)
    train = trained.read(get_training_table_name("train"))
    model_card = store.recorded(1, "card")
    assert model_card["inputs"] == list(MODEL_INPUTS)
    assert (model_card["training_rows"], model_card["settings"]["n_trees"]) == (
        train.count(),
        6,
    )
    assert set(store.recorded(1, "test_metrics")) == {
        "rmse",
        "ndcg",
        "mean_reader_ndcg",
    }
    assert trained.read(get_training_table_name("test_inputs")).columns == [
        *MODEL_INPUTS,
        "target",
    ]


def test_restart_from_training_reuses_feature_tables(workspace, small_root):
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(workspace.root, "features").rglob("*")
    }
    run("run --start-at training --n-trees 2", workspace, small_root)
    assert len(model_store(workspace).find("champion").trees) == 2
    assert [model.version for model in model_store(workspace).versions()] == ["1", "2"]
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_failed_stage_stops_downstream_stages(spark, small_root, tmp_path):
    with pytest.raises(MissingTableError, match="features/final"):
        run("run --start-at sets", Workspace(spark, tmp_path), small_root)
    with pytest.raises(ModelUnreadableError, match="no trained model"):
        run("run --start-at prediction", Workspace(spark, tmp_path), small_root)
    assert list(tmp_path.iterdir()) == []


def test_jobs_run_individually(workspace, small_root, capsys):
    run("train --listwise --n-trees 2 --max-depth 2 --alias staging", workspace)
    assert (
        model_store(workspace).version_of("champion"),
        model_store(workspace).version_of("staging"),
    ) == (1, 2)

    run("promote 1 --alias staging --since 2100-01-01T00:00:00Z", workspace)
    run("answer --alias staging", workspace, small_root)
    assert to_sorted_tuples(
        workspace.read(RESPONSES_TABLE).select("model_version").distinct()
    ) == [("2",)]
    run("recommend --given-models --length 2 --min-score 0", workspace, small_root)
    assert to_sorted_tuples(
        workspace.read(RECOMMENDATIONS_TABLE).select("place").distinct()
    ) == [(1,), (2,)]
    run("hit-rate --readers 7", workspace, small_root)
    assert workspace.read(HITS_TABLE).count() == 7
    run("ndcg", workspace, small_root)
    assert {"hit_rate", "ideal_dcg"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )

    run("query views_per_day", workspace, small_root)
    assert_same_rows(
        workspace.read("queries/views_per_day"),
        run_duckdb_query(small_root, VIEWS_PER_DAY_SQL),
    )
    run("stream hourly-activity", workspace, small_root)
    assert workspace.read("streams/hourly_activity/batch-0").count() > 0


def test_report_commands_run_on_existing_tables(workspace, small_root, capsys):
    run("info", workspace, small_root)
    run("select univariate", workspace)
    run("reader nobody", workspace, small_root)
    run("timeline nobody", workspace, small_root)
    assert {"n_trees", "f_value", "unknown", "step_no"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    assert (
        len(workspace.read(get_training_table_name("selected_by_univariate")).columns)
        == 11
    )


def test_csv_files_are_ingested_and_merged(spark, small_root, tmp_path):
    workspace = Workspace(spark, tmp_path / "out")
    (tmp_path / "update.csv").write_text("title,page\nfresh,new page")
    run(f"ingest articles {tmp_path}/*.csv", workspace)
    assert to_sorted_tuples(workspace.read("ingest/articles"), "page", "title") == [
        ("new page", "fresh")
    ]

    run(f"merge {tmp_path}/update.csv", workspace, small_root)
    existing_titles = {
        article["page"]: article["title"]
        for article in read_table_rows(small_root, "articles")
    }
    assert dict(
        to_sorted_tuples(
            get_stored_table(workspace, "articles").read(), "page", "title"
        )
    ) == existing_titles | {"new page": "fresh"}


def test_full_pipeline_from_csv_with_custom_headers(spark, small_root, tmp_path):
    for table in RUN_INPUT_TABLES:
        rows = read_table_rows(small_root, table)
        header = [
            {"user_id": "userId", "time_on_page_history": "dwell"}.get(name, name)
            for name in rows[0]
        ]
        (tmp_path / table).mkdir()
        (tmp_path / table / "export.csv").write_bytes(
            csv_text(header, [row.values() for row in rows]).encode()
        )
    workspace = Workspace(spark, tmp_path / "out")
    run(
        "run --linear --input-format csv --header userId=user_id --header dwell=time_on_page_history",
        workspace,
        str(tmp_path),
    )

    outcomes = rows_of(
        summarize_reader_outcomes(workspace.path(CONVERTED_ROOT), workspace)
    )
    reads, labelled_reads = (
        run_duckdb_query(small_root, sql)
        for sql in (PREPARE_READS_SQL, BUILD_FEATURE_TABLES_SQL)
    )
    ground_truth = {
        row["user_id"]: row["true_pages"]
        for row in run_duckdb_query(small_root, HOLDOUT_GROUND_TRUTH_SQL)
    }
    recommendations = to_sorted_tuples(
        workspace.read(RECOMMENDATIONS_TABLE), "user_id", "place", "page_id", "score"
    )
    user_ids = {
        row["user_id"] for row in read_table_rows(small_root, "reader_histories")
    } | set(ground_truth)
    assert sorted(row["user_id"] for row in outcomes) == sorted(user_ids)
    for user_id, *actual in (row.values() for row in outcomes):
        targets = [row["target"] for row in labelled_reads if row["user_id"] == user_id]
        pages, scores = (
            [
                row[i]
                for row in recommendations
                if row[0] == user_id and row[i] is not None
            ]
            for i in (2, 3)
        )
        hit = (
            bool(set(pages) & set(ground_truth[user_id]))
            if user_id in ground_truth
            else None
        )
        n_reads = sum(row["user_id"] == user_id for row in reads)
        assert actual == [
            n_reads,
            len(targets),
            sum(targets),
            ground_truth.get(user_id, []),
            pages,
            scores,
            len(pages) > len(scores),
            hit,
        ]
    assert model_store(workspace).recorded(1, "holdout_metrics")["hits"] == sum(
        bool(row["hit"]) for row in outcomes
    )
