import pytest

from nextread.operators.few_keys import deduplicate_by_key, join_sparse_lookup
from nextread.operators.joins import join_lookup
from nextread.plans.ingest import start_table, get_stored_table
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.workspace import Workspace
from tests.support import assert_same_rows
from tests.traffic import ID_BYTES, make_synthetic_histories, measure_shuffle_bytes


def test_initial_load_shuffles_only_duplicate_rows(spark, tmp_path):
    histories = make_synthetic_histories(spark, 2_000, "1 + id % 50")
    workspace = Workspace(spark, tmp_path)
    input_df = histories.union(histories.where("history_size = 1"))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: start_table(workspace, "reader_histories", input_df)
        )
        < 2_000 * ID_BYTES / 2
    )
    assert_same_rows(
        get_stored_table(workspace, "reader_histories")
        .read()
        .select(histories.columns),
        histories,
    )


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_deduplication_and_sparse_join_match_unoptimized_results(
    spark, monkeypatch, max_hashes
):
    monkeypatch.setattr("nextread.operators.few_keys.MAX_BROADCAST_HASHES", max_hashes)
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)], "key string, n int"
    )
    lookup_df = create_small_dataframe(
        spark, [("a", "x"), (None, "y"), ("c", "z")], "key string, file string"
    )
    assert_same_rows(deduplicate_by_key(df, "key"), df.distinct())
    assert_same_rows(
        join_sparse_lookup(df, lookup_df, "key"), join_lookup(df, lookup_df, "key")
    )
