from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nextread.session import run_concurrently
from nextread.sources.batch_table import BatchTable
from nextread.sources.filesystem import exists
from nextread.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_small_dataframe,
)
from tests.support import to_sorted_tuples


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("key string, value int")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope():
        scoped_files = run_concurrently(
            spark, {"in a thread": lambda: materialize(outer_df, "freed")}
        )["in a thread"].inputFiles()
        assert all(exists(spark, path) for path in scoped_files)
    assert not any(exists(spark, path) for path in scoped_files)
    assert outer_df.count() == materialize(outer_df, "later").count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )


def test_batch_commit_is_idempotent_and_atomic(spark, schema, tmp_path):
    table = BatchTable(spark, str(tmp_path), schema)
    assert to_sorted_tuples(table.read()) == []
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.commit(create_small_dataframe(spark, [("a", value)], schema), batch_id)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 3)]

    (tmp_path / "batch-1" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    table.commit(create_small_dataframe(spark, [("a", 4)], schema), 1)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 4)]


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, schema, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), schema, keys=["key"], batches_per_snapshot=3
    )
    state, state_history = {}, []
    for batch_id in range(11):
        changes = {
            None: batch_id,
            str(batch_id % 4): None if batch_id == 9 else batch_id,
        }
        table.commit(create_small_dataframe(spark, changes.items(), schema), batch_id)
        state_history.append(state := state | changes)
    assert dict(to_sorted_tuples(table.read())) == state
    assert table.read().count() == len(state)
    assert dict(to_sorted_tuples(table.read(before=10))) == state_history[9]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize("keys", [(), ["key"]], ids=["appended", "upserted"])
def test_compacts_only_fragmented_partitions_and_deletes_only_current_run_dirs(
    spark, schema, tmp_path, keys
):
    def open_table() -> BatchTable:
        return BatchTable(
            spark,
            str(tmp_path),
            schema,
            keys,
            lambda: col("key"),
            batches_per_snapshot=2,
        )

    open_table().commit(
        create_small_dataframe(spark, [("quiet", 0), ("busy", 0)], schema), 0
    )
    table = open_table()
    for batch_id in range(1, 6):
        table.commit(
            create_small_dataframe(spark, [("busy", batch_id)], schema), batch_id
        )
    assert to_sorted_tuples(table.read()) == [
        *(("busy", batch_id) for batch_id in range(5 if keys else 0, 6)),
        ("quiet", 0),
    ]
    assert [
        path.split("/")[-3:-1] for path in table.read(parts=["quiet"]).inputFiles()
    ] == [["batch-0", "part=quiet"]]
    snapshots = {"snapshot-3"} if keys else {"snapshot-1", "snapshot-3"}
    assert {path.name for path in tmp_path.iterdir()} == {
        "batch-0",
        "batch-4",
        "batch-5",
        *snapshots,
    }
    assert table.superseded() == [f"{tmp_path}/batch-0/part=busy"]
