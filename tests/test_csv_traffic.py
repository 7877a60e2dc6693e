from nextread.plans.ingest import convert_csv_inputs
from nextread.sources.csv_files import parse_csv_files
from nextread.sources.csv_tables import write_csv
from nextread.sources.deliveries import extract_records
from nextread.sources.schemas import READER_HISTORIES
from nextread.sources.workspace import Workspace
from tests.support import assert_same_rows
from tests.traffic import ID_BYTES, make_synthetic_histories, measure_shuffle_bytes


def test_large_files_shuffle_only_records_crossing_split_boundaries(
    spark, tmp_path, with_settings
):
    histories = make_synthetic_histories(spark, 2_000, "5").replace(
        "member", 'a "member",\n\nof two\r\nlines'
    )
    write_csv(histories, str(tmp_path / "in"))
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
        }
    )

    def read_and_verify() -> None:
        records = extract_records(
            parse_csv_files(spark, str(tmp_path / "in"), 0), READER_HISTORIES
        )
        assert_same_rows(records.select(histories.columns), histories)

    assert 0 < measure_shuffle_bytes(spark, read_and_verify) < 2_000 * ID_BYTES / 2


def test_csv_conversion_shuffles_only_records_with_duplicate_ids(spark, tmp_path):
    histories = make_synthetic_histories(spark, 2_000, "1 + id % 50")
    workspace = Workspace(spark, tmp_path / "out")
    write_csv(
        histories.union(histories.where("history_size = 1")), str(tmp_path / "in")
    )
    sources = {"reader_histories": str(tmp_path / "in")}
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: convert_csv_inputs(workspace, sources))
        < 2_000 * ID_BYTES / 2
    )
    assert_same_rows(workspace.read("raw/reader_histories.parquet"), histories)
