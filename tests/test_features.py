import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count_distinct

from nextread.columns import CATEGORY_COLUMNS, MissingColumnsError
from nextread.operators.histories import (
    parse_reads_lenient,
    get_rejected_histories,
    build_typed_reads,
)
from nextread.operators.interests import build_interest_profiles, with_category_shares
from nextread.operators.targets import (
    EngagementWeights,
    compute_engagement_score,
    with_robust_target,
    with_scaled_target,
)
from nextread.plans.features import (
    FEATURE_INPUT_TABLES,
    FeatureSettings,
    get_feature_table_name,
    run_feature_job,
)
from nextread.plans.ingest import convert_csv_inputs
from nextread.queries.features import mix_features, prepare_reads, validate_histories
from nextread.queries.features_sql import (
    BUILD_FEATURE_TABLES_SQL,
    FEATURE_STAGE_SUMMARY_SQL,
)
from nextread.sources.schemas import READER_HISTORIES, TABLE_SCHEMAS
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import read_table
from nextread.sources.workspace import MissingTableError, Workspace
from tests.awkward_tables import csv_text, read_table_rows
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_tuples


def histories(spark, *rows):
    return create_small_dataframe(
        spark,
        [(user_id, "member", 3, *lists, None) for user_id, *lists in rows],
        READER_HISTORIES,
    )


@pytest.fixture
def categorised(spark):
    rows = [
        (1, "SP", "A", None, "P"),
        (1, "SP", "A", None, None),
        (1, None, "B", "Y", "R"),
        (2, "MG", None, "Z", "S"),
        (2, "MG", None, "Z", "T"),
    ]
    return create_small_dataframe(
        spark,
        rows,
        "user_id int, " + ", ".join(f"{name} string" for name in CATEGORY_COLUMNS),
    )


def test_minutes_since_last_orders_by_timestamp_then_list_position(spark):
    row = ("u", " b ,a,b", "150000, 0, 150000", "1,2,3", "0,0,0", "0.5,1,2", "1,1,1")
    reads = build_typed_reads(histories(spark, row, row), cold_start_threshold=4)
    assert to_sorted_tuples(
        reads, "read_no", "page_id", "read_at", "minutes_since_last", "cold_start"
    ) == [
        (1, "b", datetime(1970, 1, 1, 0, 2, 30), 2, True),
        (2, "a", datetime(1970, 1, 1), 0, True),
        (3, "b", datetime(1970, 1, 1, 0, 2, 30), 0, True),
    ]


def test_rejection_reason_prioritizes_error_type_over_column_order(spark):
    # These rows are intentionally malformed.
    malformed_histories = histories(
        spark,
        ("missing", "", "x", "1,2", "1", "1", None),
        ("uneven", "a", "x", "1", "1,2", "1", "1,2"),
        ("bad", "a", "1", "1.5", "1", "x", "1"),
    )
    assert to_sorted_tuples(
        get_rejected_histories(malformed_histories), "user_id", "reason", "bad_column"
    ) == [
        ("bad", "bad_value", "number_of_clicks_history"),
        ("missing", "missing_list", "page_visits_count_history"),
        ("uneven", "uneven_lists", "time_on_page_history"),
    ]
    assert build_typed_reads(malformed_histories).count() == 0
    assert parse_reads_lenient(malformed_histories).count() == 3


def test_validation_error_lists_missing_columns(spark, small_root, tmp_path):
    df = read_table(spark, small_root, "reader_histories").drop("history", "user_type")
    df.write.parquet(str(tmp_path / "reader_histories.parquet"))
    with pytest.raises(MissingColumnsError, match="user_type, history"):
        validate_histories(spark, str(tmp_path))


@pytest.mark.parametrize("has_hot_readers", [True, False])
def test_null_categories_count_only_toward_total_reads(categorised, has_hot_readers):
    shares = with_category_shares(categorised, has_hot_readers=has_hot_readers)
    assert to_sorted_tuples(
        shares,
        "user_id",
        "total_reads",
        "count_local_state",
        "rel_local_state",
        "rel_theme_sub",
    ) == [
        (1, 3, None, None, 1 / 3),
        (1, 3, 2, 2 / 3, None),
        (1, 3, 2, 2 / 3, 1 / 3),
        (2, 2, 2, 1.0, 0.5),
        (2, 2, 2, 1.0, 0.5),
    ]
    assert to_sorted_tuples(build_interest_profiles(categorised, ["local_region"])) == [
        (1, "local_region", "A", 2, 2 / 3),
        (1, "local_region", "B", 1, 1 / 3),
    ]


def test_category_shares_support_column_subset_and_zero_fill(categorised):
    shares = with_category_shares(categorised, ["theme_main"], fill_zero=True)
    assert shares.columns[len(categorised.columns) :] == [
        "total_reads",
        "count_theme_main",
        "rel_theme_main",
    ]
    assert (
        to_sorted_tuples(
            shares.where("theme_main IS NULL"), "count_theme_main", "rel_theme_main"
        )
        == [(0, 0.0)] * 2
    )


def test_engagement_score_applies_weights_and_defaults(spark):
    df = create_small_dataframe(
        spark,
        [
            (1, 5, 3000, 50.0, 120, 260, 50),
            (2, None, None, 10.0, None, None, -1),
            (3, 0, 0, 0.0, 600, 130, 0),
        ],
        "id int, number_of_clicks int, time_on_page int, scroll_percentage double, minutes_since_last int, "
        "history_size int, gap_days int",
    )
    click_only_weights = EngagementWeights(click=2, second=0, scroll=0, pause_hour=0)
    scores = df.select(
        "id",
        compute_engagement_score().alias("usual"),
        compute_engagement_score(click_only_weights).alias("clicks"),
    )
    assert to_sorted_tuples(scores) == [(1, 85.0, 10.0), (2, 7.25, 0.0), (3, 0.0, 0.0)]


@pytest.mark.parametrize(
    ("scores", "targets"),
    [([0.0, 1.0, 3.0], [0, 5, 10]), ([7.0, 7.0], [0, 0]), ([7.0], [0]), ([], [])],
)
def test_scores_are_log_scaled_to_target_range(spark, scores, targets):
    df = create_small_dataframe(
        spark, [(score,) for score in scores], "raw_score double"
    )
    assert [
        target for _, target in to_sorted_tuples(with_scaled_target(df, 10))
    ] == targets


def test_robust_target_is_only_centred_when_iqr_is_zero(spark):
    df = create_small_dataframe(
        spark,
        [(score,) for score in [None, 2.0, 2.0, 2.0, 2.0, 9.0]],
        "raw_score double",
    )
    assert [target for _, target in to_sorted_tuples(with_robust_target(df))] == [
        None,
        0,
        0,
        0,
        0,
        7,
    ]


def test_rerun_overwrites_existing_and_partially_written_tables(
    spark, small_root, tmp_path, caplog
):
    settings = FeatureSettings(
        sample_rate=0.5, cold_start_threshold=10**6, target_range=10
    )
    sampled = run_feature_job(small_root, Workspace(spark, tmp_path), settings)
    assert sampled.agg(
        F.max("target") <= 10, bool_and("cold_start"), count_distinct("user_id") <= 35
    ).first() == ((True,) * 3)

    Path(tmp_path, get_feature_table_name("final"), "_SUCCESS").unlink()
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(MissingTableError, match="half-written"):
        workspace.read(get_feature_table_name("final"))

    with caplog.at_level(logging.INFO, "nextread"):
        assert_same_rows(
            run_feature_job(small_root, workspace),
            run_duckdb_query(small_root, BUILD_FEATURE_TABLES_SQL),
        )
    summary = workspace.read(get_feature_table_name("summary"))
    assert_same_rows(summary, run_duckdb_query(small_root, FEATURE_STAGE_SUMMARY_SQL))
    for stage, n_rows in to_sorted_tuples(summary, "stage", "n_rows"):
        assert workspace.read(get_feature_table_name(stage)).count() == n_rows
        assert f"stage {stage}: {n_rows} rows" in caplog.text
    assert workspace.read(get_feature_table_name("quarantine")).columns == [
        *READER_HISTORIES.names,
        "reason",
        "bad_column",
    ]


def test_csv_and_parquet_inputs_produce_same_features(spark, small_root, tmp_path):
    for name in ("reader_histories", "articles"):
        header, rows = TABLE_SCHEMAS[name].names, [
            tuple(row.values()) for row in read_table_rows(small_root, name)
        ]
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_bytes(csv_text(header, rows[:20]).encode())
        (tmp_path / name / "b.csv").write_bytes(
            csv_text(header[::-1], [row[::-1] for row in rows[20:]]).encode()
        )
    workspace = Workspace(spark, tmp_path / "out")
    data_root = convert_csv_inputs(
        workspace, {name: str(tmp_path / name) for name in FEATURE_INPUT_TABLES}
    )
    assert_same_rows(
        run_feature_job(data_root, workspace),
        run_duckdb_query(small_root, BUILD_FEATURE_TABLES_SQL),
    )


@pytest.mark.parametrize("query", [prepare_reads, mix_features])
def test_missing_required_column_raises_instead_of_returning_empty_result(
    spark, small_root, tmp_path, query
):
    read_table(spark, small_root, "reader_histories").drop("history").write.parquet(
        f"{tmp_path}/reader_histories.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="reader_histories lacks the columns: history"
    ):
        query(spark, str(tmp_path))
