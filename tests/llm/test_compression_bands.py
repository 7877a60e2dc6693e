import base64
import random

import pytest
import zstandard

from nextread.llm.compression_bands import with_quality
from nextread.llm.queries import quality_rules
from nextread.sources.scratch import create_small_dataframe
from tests.awkward_tables import read_table_rows
from tests.llm.brute_force import word_measures
from tests.llm.made_up import (
    EDGE_CASE_ROW_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import final_plan, rows_of, to_sorted_tuples

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def noise(n_words: int) -> str:
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def make_boilerplate_text(n_lines: int) -> str:
    return "\n".join(f"{'unsubscribe-' * 6}{i}" for i in range(n_lines))


def test_metrics_match_brute_force_and_good_documents_are_kept(spark, medium_root):
    result = quality_rules(spark, medium_root)
    assert "Exchange" not in final_plan(result)
    rows = {row["doc_id"]: row for row in rows_of(result)}
    for doc in read_table_rows(medium_root, "documents"):
        row = rows[doc["doc_id"]]
        assert tuple(row[name] for name in MEASURES) == word_measures(doc["text"])
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
    good_rows = [
        rows[label["doc_id"]]
        for label in read_table_rows(medium_root, "labels")
        if label["quality"] == 1
    ]
    assert all(row["kept"] != row["base_failed"] for row in good_rows)


def test_rejects_low_quality_documents_that_pass_base_rule(spark, large_root):
    kept_by_id = dict(
        quality_rules(spark, large_root)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labels = [
        label
        for label in read_table_rows(large_root, "labels")
        if label["doc_id"] in kept_by_id
    ]
    bad_kept, good_kept = (
        [kept_by_id[label["doc_id"]] for label in labels if label["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(bad_kept) < 0.25 * len(bad_kept) and sum(good_kept) > 0.995 * len(
        good_kept
    )


def test_bands_are_per_language_and_unaffected_by_duplicates(spark):
    # The menu text and hexadecimal noise are synthetic test data.
    rng = random.Random(0)
    menu = " | ".join(generate_text(100, 300).split())
    hex_texts = [
        " ".join(rng.randbytes(16).hex() for _ in range(n_words))
        for n_words in (70, 3_000)
    ]
    rows = [(generate_text(seed, 400), "north", None) for seed in range(100)]
    rows += [(generate_text(seed, 200, "east"), "east", None) for seed in range(25)]
    rows += [
        (
            f"{generate_text(101, 60)}\n{generate_text(102, 280)}\n{generate_text(101, 60)}",
            "north",
            None,
        ),
        (generate_text(103, 400), None, None),
    ]
    rows += [(menu, "north", "repetitive")] * 200
    rows += [
        (text, language, "incompressible")
        for text in hex_texts
        for language in ("north", "rare", None)
    ]
    result = with_quality(
        create_small_dataframe(spark, rows, "text string, lang string, expected string")
    )
    assert (
        to_sorted_tuples(
            result.where("NOT reason <=> expected"),
            "lang",
            "n_bytes",
            "reason",
            "expected",
        )
        == []
    )


def test_each_rule_reports_its_rejection_reason(spark):
    expected_reasons = {
        generate_text(1, 50): None,
        generate_text(1, 5_000): None,
        generate_text(1, 5_000, "east"): None,
        generate_text(1, 49): "too_short",
        generate_text(1, 30) + " " + generate_text(1, 30): "repeated_words",
        make_boilerplate_text(200): "repetitive",
        noise(200): "incompressible",
        generate_text(1, 1_000) + "\n" + make_boilerplate_text(80): "repetitive_chunks",
        generate_text(1, 500, "east")
        + "\n"
        + make_boilerplate_text(30)
        + "\n"
        + noise(330): "incompressible_chunks",
    }
    actual = to_sorted_tuples(
        with_quality(documents(spark, list(expected_reasons))),
        "doc_id",
        "reason",
        "kept",
    )
    assert [row[1:] for row in actual] == [
        (reason, reason is None) for reason in expected_reasons.values()
    ]


def test_detects_outlier_chunks_in_otherwise_good_text(spark):
    # The base64 data and filler are synthetic test data.
    rng = random.Random(0)

    def make_chunk(seed: int, kind: str) -> str:
        good_text = generate_text(seed, 200).replace("ä", "a")[:1024]
        return {
            ".": good_text,
            "n": base64.b64encode(rng.randbytes(768)).decode(),
            "r": "x" * 1024,
        }[kind]

    expected_reasons = {
        "." * 27 + "n" * 7: "incompressible_chunks",
        "." * 27 + "r" * 10: "repetitive_chunks",
        "." * 20 + "nrn" + "." * 20: "incompressible_chunks",
        "..r.n" * 6 + "r": "repetitive_chunks",
        "..r": "repetitive_chunks",
        "." * 20 + "nn" + "." * 20 + "rr": None,
    }
    texts = [
        "".join(make_chunk(*chunk_spec) for chunk_spec in enumerate(layout))
        for layout in expected_reasons
    ]
    assert to_sorted_tuples(
        with_quality(documents(spark, texts)), "doc_id", "reason"
    ) == list(enumerate(expected_reasons.values()))


def test_compression_ratios_cover_entire_text(spark):
    data = generate_text(2, 350).encode()
    (row,) = rows_of(with_quality(documents(spark, [data.decode()])))
    parts = [data, data[:1024], data[1024:2048], data[-1024:]]
    assert [row["ratio"], *row["chunk_ratios"]] == pytest.approx(
        [len(zstandard.compress(part)) / len(part) for part in parts]
    )


def test_lines_and_windows_do_not_cross_document_boundaries(spark):
    texts = [
        "a b\n\n \n \na b\na b\r\na b",
        "a b",
        "c a b",
        "c a b c",
        "x x x x",
        "#*$%&|<>@",
    ]
    actual = to_sorted_tuples(
        with_quality(documents(spark, texts)), "doc_id", *MEASURES
    )
    assert [row[1:] for row in actual] == list(map(word_measures, texts))


def test_handles_edge_case_rows(spark):
    rows = rows_of(with_quality(make_edge_case_documents(spark)))
    assert [tuple(row[name] for name in MEASURES) for row in rows] == list(
        map(word_measures, EDGE_CASE_ROW_TEXTS)
    )
    assert [rows[-1][name] for name in ("ratio", "reason", "kept", "score")] == [
        None,
        "too_short",
        False,
        "own",
    ]
    assert rows_of(with_quality(documents(spark, []))) == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # This text is deliberately invalid UTF-8.
    malformed_docs = spark.sql("SELECT string(X'61FF2062') AS text")
    assert to_sorted_tuples(
        with_quality(malformed_docs), "n_words", "word_chars", "n_bytes"
    ) == [(2, 3, 6)]
