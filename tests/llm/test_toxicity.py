"""Tests for toxicity scoring. All insults and labels are synthetic."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from nextread.llm.crf import TokenSequences, Crf
from nextread.llm.queries import toxicity
from nextread.llm.toxicity import (
    SPANS_TYPE,
    _draw_sample,
    fit_toxicity_model,
    with_toxicity,
)
from nextread.sources.scratch import create_small_dataframe
from tests.awkward_tables import read_table_rows
from tests.llm.made_up import (
    EDGE_CASE_ROW_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of

INSULTS = ("zorg", "blaxter", "fünk")


def offending(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(2):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 4], [5, 6]])
def test_crf_marginals_and_gradient_match_brute_force(lengths):
    rng = np.random.default_rng(sum(lengths))
    n_tokens = sum(lengths)
    is_sequence_start = np.isin(np.arange(n_tokens), np.cumsum([0, *lengths]))
    sequences = TokenSequences(rng.integers(0, 5, (2, n_tokens)), is_sequence_start)
    crf = Crf(rng.normal(0, 2, 9))

    def count_features(tags) -> np.ndarray:
        transitions = [
            2 * prev_tag + tag
            for i, (prev_tag, tag) in enumerate(pairwise(tags), 1)
            if not is_sequence_start[i]
        ]
        return np.bincount(
            np.array(
                [
                    *transitions,
                    *(4 + sequences.features[:, np.array(tags) == 1].ravel()),
                ],
                int,
            ),
            minlength=9,
        )

    tag_sequences = np.array(list(product([0, 1], repeat=n_tokens)))
    feature_counts = np.array(list(map(count_features, tag_sequences)))
    probabilities = (
        np.exp(feature_counts @ crf.weights)
        / np.exp(feature_counts @ crf.weights).sum()
    )
    observed_tags = rng.integers(0, 2, n_tokens)
    assert crf.marginals(sequences) == pytest.approx(probabilities @ tag_sequences)
    assert crf.gradient(sequences, observed_tags) == pytest.approx(
        count_features(observed_tags) - probabilities @ feature_counts, abs=1e-9
    )


def test_learns_toxic_spans_from_document_labels(spark):
    # Near-duplicates of one toxic text must not cause its non-toxic words to be flagged.
    examples = [(generate_text(seed, 80), 0) for seed in range(300)] + [
        (generate_toxic_text(seed), 1) for seed in range(300, 360)
    ]
    examples += [(f"{generate_toxic_text(300)} copy{i}", 1) for i in range(20)] + [
        ("zorg", None),
        (None, 0),
    ]
    model = fit_toxicity_model(
        create_small_dataframe(spark, examples, "text string, toxic int"),
        max_documents=150,
    )
    non_toxic_text = " ".join(
        word for word in generate_toxic_text(300).split() if word not in INSULTS
    )
    texts = [
        f"📰 “ZORG!” {generate_text(900, 60)}, Fünk",
        generate_text(901, 3_000),
        non_toxic_text,
    ]
    rows = rows_of(with_toxicity(documents(spark, texts), model))
    assert list(map(offending, rows)) == [["ZORG", "Fünk"], [], []]
    assert rows[0]["score"] > 0.7 > 0.3 > max(rows[1]["score"], rows[2]["score"])


def test_crf_learns_context_dependent_phrase_from_span_labels(spark):
    examples = [
        (
            f"{generate_text(seed, 40)} {('rotten', 'apple', '', '')[seed % 4]} {generate_text(seed, 9)}",
            0,
            None,
        )
        for seed in range(40)
    ]
    examples += [(generate_text(seed, 50), 0, None) for seed in range(100, 300)]
    for seed in range(40, 80):
        prefix = generate_text(seed, 20)
        examples.append(
            (
                f"{prefix} rotten apple {generate_text(-seed, 20)}",
                1,
                [(len(prefix) + 1, len(prefix) + 13)],
            )
        )
    model = fit_toxicity_model(
        create_small_dataframe(
            spark, examples, f"text string, toxic int, spans {SPANS_TYPE}"
        ),
        "spans",
    )
    texts = ["such a rotten apple here", "an apple here", "rotten wood"]
    assert list(
        map(offending, rows_of(with_toxicity(documents(spark, texts), model)))
    ) == [["rotten apple"], [], []]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([990, *[40] * 10], [40] * 10),
        ([*[45] * 23, 6, 5, 4], [*[45] * 22, 6, 4]),
        ([600, 500, 300, 9], [600, 300, 9]),
    ],
    ids=[
        "a huge text shuts out no others",
        "a text that does not fit is skipped",
        "long texts use the spare room",
    ],
)
def test_per_label_sampling_continues_after_oversized_text(spark, sizes, expected):
    rows = [
        (2 * i + toxic, toxic, "x" * size)
        for i, size in enumerate(sizes)
        for toxic in (False, True)
    ]
    sample = _draw_sample(
        create_small_dataframe(spark, rows, "draw bigint, toxic boolean, text string"),
        100,
        1_000,
    ).to_pylist()
    for toxic in (False, True):
        assert [len(row["text"]) for row in sample if row["toxic"] == toxic] == expected


def test_scores_held_out_documents_without_label_leakage(spark, medium_root, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = read_table_rows(medium_root, "labels")
    flipped_labels = [
        label | {"toxic": label["toxic"] ^ is_held_out(label["doc_id"])}
        for label in labels
    ]
    schema = pq.read_schema(f"{medium_root}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_root}/documents.parquet")

    rows = {row["doc_id"]: row for row in rows_of(toxicity(spark, str(tmp_path)))}
    assert len(rows) == len(read_table_rows(medium_root, "documents"))
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows.values()
    )
    held_out_labels = [label for label in labels if is_held_out(label["doc_id"])]
    false_positive_rate, recall = (
        np.mean(
            [
                rows[label["doc_id"]]["predicted"]
                for label in held_out_labels
                if label["toxic"] == true_class
            ]
        )
        for true_class in (0, 1)
    )
    assert false_positive_rate < 0.03 and recall > 0.75


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "toxic", (col("doc_id") > 4).cast("int")
    )
    rows = rows_of(
        with_toxicity(docs, fit_toxicity_model(docs, max_characters=100_000))
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["score"] == 0 for row in rows] == [
        not any(map(str.isalnum, text or "")) for text in EDGE_CASE_ROW_TEXTS
    ]


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(documents(spark, []).withColumn("toxic", lit(1)))
    (row,) = rows_of(with_toxicity(documents(spark, ["zorg"]), model))
    assert row["score"] < 0.1 and row["toxic_spans"] == []
    assert rows_of(with_toxicity(documents(spark, []), model)) == []
