from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from nextread.llm.corpus import DOCUMENT_COLUMNS, TABLE_SCHEMAS
from nextread.sources.scratch import materialize, create_small_dataframe
from tests.llm.brute_force import shingle_counts, similarity_groups
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)
from tests.llm.test_packing import count_sequences
from tests.support import rows_of

PASSAGE = generate_text(1_000, 60)


def stage_results(spark, docs) -> dict[str, list[dict]]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        assert name == "sequence_packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        results[name] = rows_of(docs)
    return results


def test_each_stage_processes_previous_stage_output(spark, true_ids):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    texts |= {
        60: generate_text(60, 100, "east"),
        61: None,
        62: texts[1],
        63: replace_random_words(texts[2], 0, 1),
    }
    texts |= {
        64: f"{generate_text(64, 90)} {PASSAGE}",
        65: f"{PASSAGE}\n{generate_text(65, 90)}",
        66: PASSAGE,
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 60 else "north",
            "web" if 5 < doc_id < 60 else "books",
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    results = stage_results(
        spark, create_small_dataframe(spark, rows, TABLE_SCHEMAS["documents"])
    )
    texts_by_stage = {
        name: {row["doc_id"]: row.get("text") for row in result}
        for name, result in results.items()
    }

    assert texts.keys() - texts_by_stage["language_id"].keys() == {60, 61}
    assert texts_by_stage["language_id"].keys() - texts_by_stage[
        "minhash_dedup"
    ].keys() == {62, 63}
    assert texts_by_stage["suffix_dedup"] == {
        doc_id: texts[doc_id] for doc_id in (*range(60), 64)
    } | {65: f"\n{generate_text(65, 90)}"}
    assert all(row["n_chars"] == len(row["text"]) for row in results["suffix_dedup"])
    sampled_counts = Counter(row["source"] for row in results["temperature_mixing"])
    assert sampled_counts["books"] > 8 and sampled_counts["web"] < 54
    packed = Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4"))
        for row in results["sequence_packing"]
    )
    assert packed == Counter(
        (row["doc_id"], *true_ids(row["text"]), 0)
        for row in results["temperature_mixing"]
    )


def test_full_pipeline_packs_one_document_per_duplicate_group(
    spark, small_root, small_texts
):
    segments = rows_of(corpus_pipeline.run(spark, small_root))
    groups = similarity_groups(
        small_texts,
        {doc_id: shingle_counts(text) for doc_id, text in small_texts.items()},
        0.8,
    )
    packed_doc_ids = {segment["doc_id"] for segment in segments}
    assert packed_doc_ids <= set(groups.values()) and len(packed_doc_ids) > 0.8 * len(
        small_texts
    )
    assert (
        count_sequences(segments, 2048)
        < 1.03 * sum(segment["length"] for segment in segments) / 2048
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    result = stage(spark, make_edge_case_documents(spark), "unused").toArrow()
    assert name == "sequence_packing" or tuple(result.column_names) == DOCUMENT_COLUMNS
    doc_ids = result["doc_id"].to_pylist()
    assert {-(2**63), 7} <= set(doc_ids)
    assert (None in doc_ids) == (name == "sequence_packing")
    assert (-1 in doc_ids) == (name != "language_id")


def test_empty_input_returns_no_rows(spark):
    assert not any(stage_results(spark, documents(spark, [])).values())
