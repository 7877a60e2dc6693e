"""Check CSV ingestion against Python's built-in CSV reader. All malformed files are synthetic."""

import csv
import io
import math
import random
import re
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_millis

from nextread.columns import MissingColumnsError
from nextread.functions.csv_text import BYTE_ORDER_MARK
from nextread.plans.evaluation import (
    export_baseline,
    export_relevance,
    read_holdout_csv,
    run_grading_job,
)
from nextread.plans.features import get_feature_table_name, run_refresh_job
from nextread.plans.ingest import (
    convert_csv_inputs,
    ingest_files,
    merge_delivery,
    start_table,
    get_stored_table,
)
from nextread.queries import ingest
from nextread.queries.evaluation_sql import EXPORT_RELEVANCE_LABELS_SQL
from nextread.queries.features import refresh_feature_tables
from nextread.queries.features_sql import BUILD_FEATURE_TABLES_SQL
from nextread.queries.streams import stream_history_files
from nextread.sources.csv_files import RecordTooLargeError, parse_csv_files
from nextread.sources.csv_tables import read_written_csv, write_csv
from nextread.sources.deliveries import extract_records, parse_files, get_skipped_files
from nextread.sources.schemas import (
    ARTICLES,
    LANDING_FILES,
    READER_HISTORIES,
    TABLE_SCHEMAS,
)
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import read_table
from nextread.sources.workspace import Workspace
from tests.awkward_tables import csv_text, read_table_rows, write_table
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_tuples

SPECIAL_CSV_TOKENS = [
    "a",
    "é",
    "📰",
    " ",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r\n",
    "\r",
    "\t",
    "#",
    "\0",
    "null",
]
SPECIAL_CSV_TOKENS += [BYTE_ORDER_MARK]


def make_edge_case_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(3)

    def generate_value() -> str:
        return "".join(rng.choices(SPECIAL_CSV_TOKENS, k=rng.randrange(5)))

    return [tuple(generate_value() for _ in ARTICLES) for _ in range(n_rows)]


def expected_round_trip_rows(rows: list[tuple]) -> list[dict]:
    return [
        {name: value or None for name, value in zip(ARTICLES.names, row, strict=True)}
        for row in rows
    ]


def reference_parse_csv(text: str | None) -> list[list[str]] | None:
    try:
        lines = io.StringIO((text or "").removeprefix(BYTE_ORDER_MARK), newline="")
        rows = [record for record in csv.reader(lines, strict=True) if record]
    except csv.Error:
        return None
    return rows if rows and max(map(len, rows)) == len(rows[0]) else None


def reference_records(data_root: str, folder: str, columns: list[str]) -> list[dict]:
    records = []
    for file in sorted(
        read_table_rows(data_root, "landing_files"),
        key=itemgetter("arrived_at", "file_path"),
    ):
        if re.fullmatch(rf"{folder}/[^/]*\.csv", file["file_path"]) and (
            rows := reference_parse_csv(file["file_text"])
        ):
            for fields in rows[1:]:
                record = dict(zip(rows[0], fields, strict=False))
                records.append(
                    {
                        "file_path": file["file_path"],
                        **{name: record.get(name) or None for name in columns},
                    }
                )
    return records


def write_merged_table(
    data_root: str, folder: str, table: str, output_dir: Path
) -> dict[str, str]:
    """Write the table with its landing records upserted, and return the latest source file for each upserted ID."""
    columns = TABLE_SCHEMAS[table].names
    rows_by_id = {
        row[columns[0]]: row
        for row in read_table_rows(data_root, table)
        + reference_records(data_root, folder, columns)
    }
    rows_by_id.pop(None, None)
    for row in rows_by_id.values():
        if isinstance(size := row.get("history_size"), str):
            row["history_size"] = int(size) if size.isdigit() else None
    write_table(
        output_dir / f"{table}.parquet",
        table,
        [itemgetter(*columns)(row) for row in rows_by_id.values()],
    )
    return {
        key: row["file_path"] for key, row in rows_by_id.items() if "file_path" in row
    }


def test_landing_file_report(spark, data_root):
    def build_expected_row(path: str, text: str | None) -> tuple:
        if not re.fullmatch(r"(articles|histories)/[^/]*\.csv", path):
            return path, "ignored", None, None
        rows = reference_parse_csv(text)
        return (
            (path, "read", len(rows) - 1, len(rows[0]))
            if rows
            else (path, "skipped", None, None)
        )

    files = read_table_rows(data_root, "landing_files")
    report = to_sorted_tuples(ingest.landing_file_report(spark, data_root))
    assert report == sorted(
        build_expected_row(file["file_path"], file["file_text"]) for file in files
    )


def test_ingest_article_files(spark, data_root):
    records = reference_records(data_root, "articles", ARTICLES.names)
    assert_same_rows(ingest.ingest_article_files(spark, data_root), records)


def test_ingest_history_files(spark, data_root):
    records = reference_records(data_root, "histories", READER_HISTORIES.names)
    for record in records:
        record["history_size"] = (
            int(size) if (size := record["history_size"] or "").isdigit() else None
        )
    assert_same_rows(ingest.ingest_history_files(spark, data_root), records)


def test_stream_history_files(spark, data_root):
    patterns = [
        r"(?s).+",
        *[r"[0-9]{1,13}"] * 3,
        r"[0-9]{1,13}(\.[0-9]+)?",
        r"[0-9]{1,13}",
    ]
    expected = []
    for record in reference_records(
        data_root, "histories", ["user_id", *READER_HISTORIES.names[3:9]]
    ):
        path, user_id, *list_fields = record.values()
        lists = [
            [element.strip(" ") for element in (text or "").split(",")]
            for text in list_fields
        ]
        is_valid = all(
            re.fullmatch(patterns[i], element)
            for i, elements in enumerate(lists)
            for element in elements
        )
        if user_id is not None and is_valid and len(set(map(len, lists))) == 1:
            for position, (page, *values) in enumerate(
                zip(*lists, strict=True), start=1
            ):
                expected.append((path, user_id, position, page, *map(float, values)))
    actual_df = stream_history_files(spark, data_root).withColumn(
        "read_at", unix_millis("read_at")
    )
    assert to_sorted_tuples(actual_df) == sorted(expected)


def test_merge_article_updates(spark, data_root):
    catalogue = {
        row["page"]: row | {"file_path": None}
        for row in read_table_rows(data_root, "articles")
    }
    for record in reference_records(data_root, "articles", ARTICLES.names):
        if record["page"] is not None:
            catalogue[record["page"]] = {
                name: record[name] for name in (*ARTICLES.names, "file_path")
            }
    assert_same_rows(
        ingest.merge_article_updates(spark, data_root), list(catalogue.values())
    )


def test_refreshed_features_match_rebuild_from_merged_tables(
    spark, data_root, tmp_path
):
    history_files = write_merged_table(
        data_root, "histories", "reader_histories", tmp_path
    )
    article_files = write_merged_table(data_root, "articles", "articles", tmp_path)
    expected = [
        row
        | {
            "history_file": history_files.get(row["user_id"]),
            "article_file": article_files.get(row["page_id"]),
        }
        for row in run_duckdb_query(tmp_path, BUILD_FEATURE_TABLES_SQL)
    ]
    assert_same_rows(refresh_feature_tables(spark, data_root), expected)


def test_latest_history_version_is_selected_before_validation(spark, tmp_path):
    valid, mismatched = (
        ("member", 9, "a", timestamps, "0", "0", "0", "1", "")
        for timestamps in ("1", "1,2")
    )
    records = [
        ("mended", *mismatched),
        ("spoilt", *valid),
        ("", *valid),
        ("spoilt", *mismatched),
        *[("mended", *valid)] * 2,
    ]
    landing_df = create_small_dataframe(
        spark,
        [("a.csv", datetime(2024, 4, 1), csv_text(READER_HISTORIES.names, records))],
        LANDING_FILES,
    )
    workspace = Workspace(spark, tmp_path)
    start_table(
        workspace,
        "reader_histories",
        create_small_dataframe(spark, [("spoilt", *valid)], READER_HISTORIES),
    )
    start_table(
        workspace,
        "articles",
        create_small_dataframe(spark, [("a", *[None] * 6)], ARTICLES),
    )

    features_df = run_refresh_job(
        workspace, {"reader_histories": parse_files(landing_df)}
    )
    assert to_sorted_tuples(features_df, "user_id", "history_file", "article_file") == [
        ("mended", "a.csv", None)
    ]
    assert to_sorted_tuples(
        workspace.read(get_feature_table_name("quarantine")), "user_id"
    ) == [("spoilt",)]
    dropped_records = to_sorted_tuples(
        workspace.read("ingest/reader_histories_left_out"), "record_no", "reason"
    )
    assert dropped_records == [(1, "replaced"), (2, "replaced"), (3, "missing_id")]


def test_column_missing_from_all_files_fails_before_writing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("userId,history\nu,['a']")
    workspace = Workspace(spark, tmp_path / "out")
    sources = {"holdout_reads": str(tmp_path / "a.csv")}
    with pytest.raises(
        MissingColumnsError, match="holdout_reads has the columns: user_id$"
    ):
        convert_csv_inputs(workspace, sources)
    assert not (tmp_path / "out").exists()


def test_catalogue_merge_is_atomic_and_idempotent(spark, tmp_path):
    def make_batch(day: int, title: str):
        file = (f"{day}.csv", datetime(2024, 4, day), f"page,title\na,{title}")
        return parse_files(create_small_dataframe(spark, [file], LANDING_FILES))

    def collect_articles(catalogue) -> list[tuple]:
        return to_sorted_tuples(catalogue, "page", "title", "url")

    workspace = Workspace(spark, tmp_path)
    start_table(
        workspace,
        "articles",
        create_small_dataframe(
            spark, [(page, *["old"] * 6) for page in "aab"], ARTICLES
        ),
    )
    merge_delivery(workspace, make_batch(2, "new"))
    (tmp_path / "catalogue" / "batch-1" / "_SUCCESS").unlink()
    assert collect_articles(get_stored_table(workspace, "articles").read()) == [
        ("a", "old", "old"),
        ("b", "old", "old"),
    ]
    for batch in (make_batch(2, "new"), make_batch(2, "new"), make_batch(1, "late")):
        assert collect_articles(merge_delivery(workspace, batch)) == [
            ("a", "new", None),
            ("b", "old", "old"),
        ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parsing_preserves_edge_case_values(spark, quoting):
    rows = [*make_edge_case_rows(400), ('long "text"\n' * 50_000, *[""] * 6)]
    landing_df = create_small_dataframe(
        spark,
        [("a.csv", None, csv_text(ARTICLES.names, rows, quoting=quoting))],
        LANDING_FILES,
    )
    assert_same_rows(
        extract_records(parse_files(landing_df), ARTICLES).select(*ARTICLES.names),
        expected_round_trip_rows(rows),
    )


def test_csv_round_trip_preserves_values_and_overwrites_existing_output(
    spark, tmp_path
):
    rows = [*make_edge_case_rows(1_000), ("",) * 7, (None,) * 7, tuple(ARTICLES.names)]
    folder = str(tmp_path / "new" / "folder")
    for batch in (rows[:5], rows):
        write_csv(create_small_dataframe(spark, batch, ARTICLES), folder)
    assert_same_rows(
        read_written_csv(spark, folder, ARTICLES), expected_round_trip_rows(rows)
    )


def test_catalogue_round_trip(spark, data_root):
    rows = [tuple(row.values()) for row in read_table_rows(data_root, "articles")]
    assert_same_rows(
        ingest.articles_csv_round_trip(spark, data_root), expected_round_trip_rows(rows)
    )


def test_ingests_from_directory_or_file_list(spark, tmp_path, caplog):
    workspace = Workspace(spark, tmp_path / "out")
    folder = tmp_path / "with space"
    (folder / "old").mkdir(parents=True)
    assert (
        ingest_files(workspace, str(folder), "articles")
        .select(*ARTICLES.names)
        .collect()
        == []
    )

    files = {
        "a.csv": b"page,title\np,one",
        "b 100%.csv": b"title,page\ntwo,q\n",
        "empty.csv": b"",
    }
    files |= {
        "cut.csv": b'page\n"r',
        "latin.csv": b"page\n\xe9",
        "c.CSV": b"page\ns",
        "old/d.csv": b"page\nt",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    assert to_sorted_tuples(
        ingest_files(workspace, str(folder), "articles"), "page", "title"
    ) == [("p", "one"), ("q", "two")]
    skipped = {
        Path(path).name: reason
        for path, reason in to_sorted_tuples(workspace.read("ingest/articles_skipped"))
    }
    assert skipped == {
        "cut.csv": "ends_inside_quote",
        "empty.csv": "empty",
        "latin.csv": "not_utf8",
    }
    assert "skipped 1 file(s) as empty" in caplog.text
    ingested_df = ingest_files(
        workspace, [str(folder / "a.csv"), str(folder / "old/d.csv")], "articles"
    )
    assert to_sorted_tuples(ingested_df, "page") == [("p",), ("t",)]


def test_split_reads_match_whole_file_reads(
    spark, awkward_root, tmp_path, with_settings
):
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": "50k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    (tmp_path / "many + 100% nasty.csv").write_bytes(
        csv_text(ARTICLES.names, make_edge_case_rows(12_000)).encode()
    )
    (tmp_path / "latin.csv").write_bytes(b"page\n\xe9")
    rng = random.Random(8)
    for number in range(40):
        tokens = rng.choices(
            ['"', '"', ",", "a", "\n", "\n", "\r\n", "\r", BYTE_ORDER_MARK],
            k=rng.randrange(30),
        )
        (tmp_path / f"scraps {number}.csv").write_bytes(
            "".join([",".join(ARTICLES.names) * (number > 5), *tokens]).encode()
        )
    (tmp_path / "bare quotes.csv").write_text(
        "page,title\n" + 'a,a 5" screen\n' * 9_001
    )
    (tmp_path / "long field.csv").write_text(
        'page,body\nb,"' + 'a ""line"",\n\n' * 20_000 + '"\n\nc'
    )
    for file in read_table_rows(awkward_root, "landing_files"):
        if file["file_path"].startswith("articles"):
            (tmp_path / Path(file["file_path"]).name).write_bytes(
                (file["file_text"] or "").encode()
            )

    def parse_and_collect(max_whole_file_bytes: int) -> tuple[list, list]:
        parsed = parse_csv_files(spark, str(tmp_path), max_whole_file_bytes)
        return to_sorted_tuples(extract_records(parsed, ARTICLES)), to_sorted_tuples(
            get_skipped_files(parsed)
        )

    whole_file_result = parse_and_collect(10**9)
    assert sum('a 5" screen' in row for row in whole_file_result[0]) == 9_001
    with_settings({"spark.sql.sources.binaryFile.maxLength": "1"})
    assert parse_and_collect(0) == whole_file_result


def test_oversized_record_raises_but_unterminated_quote_marks_file_malformed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nextread.sources.csv_files.MAX_RECORD_BYTES", 100)
    (tmp_path / "open.csv").write_text('page\n"open\n' + "line\n" * 100)
    assert to_sorted_tuples(
        parse_csv_files(spark, str(tmp_path), 0), "fault", "records"
    ) == [("ends_inside_quote", None)]
    (tmp_path / "closed.csv").write_text(
        'page\n"open\n' + "line\n" * 100 + 'closed"\nlast'
    )
    with pytest.raises(
        RecordTooLargeError, match="record 1 of .*closed.csv has 514 bytes"
    ):
        parse_csv_files(spark, str(tmp_path), 0)


def test_holdout_rows_are_numbered_in_path_order_regardless_of_file_size(
    spark, tmp_path
):
    (tmp_path / "part1.csv").write_text("userId,history\nfirst,[]")
    (tmp_path / "part2.csv").write_text(
        "history,userId\n" + "".join(f"[],{number}\n" for number in range(500))
    )
    holdout = read_holdout_csv(
        Workspace(spark, tmp_path / "out"), f"{tmp_path}/*.csv", {"userId": "user_id"}
    )
    assert to_sorted_tuples(holdout, "line_no", "user_id") == list(
        enumerate(["first", *map(str, range(500))], 1)
    )


def test_grading_ranks_submission_by_row_order(spark, tmp_path):
    (tmp_path / "labels.csv").write_text(
        "user_id,page_id,relevance\nu,a,3\nu,b,2\nu,a,1\nunserved,a,1"
    )
    (tmp_path / "mine.csv").write_text("pageId,user_id\nx,u\na,stranger\na,u\na,u\nb,u")
    workspace = Workspace(spark, tmp_path / "out")
    metrics_df = run_grading_job(
        workspace,
        {"mine": f"{tmp_path}/mine.csv"},
        f"{tmp_path}/labels.csv",
        {"pageId": "page_id"},
        3,
    )
    ndcg = 3 / math.log2(3) / (3 + 2 / math.log2(3))
    assert to_sorted_tuples(
        metrics_df, "user_id", "n_listed", "n_relevant", "ndcg"
    ) == [("u", 2, 1, pytest.approx(ndcg)), ("unserved", 0, 0, 0)]
    assert to_sorted_tuples(workspace.read("evaluation/mean_grades")) == [
        ("mine", pytest.approx(ndcg / 2))
    ]


def test_exports_labels_and_baseline_from_holdout_csv(spark, small_root, tmp_path):
    def read_exported_rows(name: str) -> list[dict]:
        texts = (file.read_text() for file in Path(tmp_path, name).glob("*.csv"))
        return [row for text in texts for row in csv.DictReader(text.splitlines())]

    holdout_rows = sorted(
        tuple(row.values()) for row in read_table_rows(small_root, "holdout_reads")
    )
    text = csv_text(
        ["history", "extra", "user_id"],
        [(history, "x", user_id) for _, user_id, history in holdout_rows],
    )
    (tmp_path / "validation.csv").write_bytes(text.encode())
    holdout = read_holdout_csv(
        Workspace(spark, tmp_path / "out"), str(tmp_path / "validation.csv")
    )

    export_relevance(holdout, str(tmp_path / "labels"))
    labels = [
        row | {"relevance": int(row["relevance"])}
        for row in read_exported_rows("labels")
    ]
    assert_same_rows(labels, run_duckdb_query(small_root, EXPORT_RELEVANCE_LABELS_SQL))

    baseline_df = export_baseline(
        read_table(spark, small_root, "reader_histories"),
        holdout,
        str(tmp_path / "baseline"),
    )
    assert_same_rows(
        read_exported_rows("baseline"), baseline_df.select("user_id", "page_id")
    )
