import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from nextread.llm.language_id import (
    KneserNey,
    extract_char_ngrams,
    fit_language_models,
    with_language,
)
from nextread.llm.queries import language_id
from nextread.sources.scratch import create_small_dataframe
from tests.awkward_tables import read_table_rows
from tests.llm.brute_force import sliding_windows
from tests.llm.made_up import (
    EDGE_CASE_ROW_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, rows_of, to_sorted_tuples


def pack_ngrams(ngrams: list[str]) -> np.ndarray:
    return np.array(
        [int.from_bytes(ngram.encode("utf-16-be")) for ngram in ngrams], np.uint64
    )


def kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = kneser_ney(Counter(seen[1:] for seen in counts), ngram[1:])
    continuations = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    if not continuations:
        return backoff_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            (count_of_counts[1] + 1)
            / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0) + discount * len(continuations) * backoff_prob
    ) / sum(continuations)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, language), language)
        for language in ("north", "south")
        for seed in range(60)
    ]
    return create_small_dataframe(
        spark,
        [*rows, (generate_text(0, 500, "east"), None), ("1234", "digits")],
        "text string, lang string",
    )


def test_ngram_extraction_lowercases_and_collapses_non_letters():
    ngrams = extract_char_ngrams(pa.array(["Ab, 12 c", "", "?!", "É"]), 4)
    assert ngrams.lengths.tolist() == [5, 0, 0, 2]
    assert (
        ngrams.values.tolist()
        == pack_ngrams(
            [*sliding_windows("   ab c ", 4), *sliding_windows("   é ", 4)]
        ).tolist()
    )


def test_probabilities_match_reference_and_sum_to_one():
    counts = Counter(sliding_windows(generate_text(1, 150), 4))
    model = KneserNey.estimate(
        pack_ngrams(list(counts)), np.array(list(counts.values())), 4
    )
    query_ngrams = sliding_windows(
        generate_text(2, 10) + " " + generate_text(3, 5, "south"), 4
    )
    assert model.probabilities(pack_ngrams(query_ngrams)) == pytest.approx(
        [kneser_ney(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )
    for context in pack_ngrams(["the\0", "zka\0", "zzz\0"]):
        assert model.probabilities(
            context + np.arange(2**16, dtype=np.uint64)
        ).sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("n_kept", [200, 1_000_000])
def test_pruning_preserves_estimates_and_total_probability_mass(spark, n_kept):
    texts = {
        "north": generate_text(1, 300),
        "south": generate_text(2, 300, "south") + " 語言 語言學",
    }
    docs = create_small_dataframe(spark, texts.items(), "lang string, text string")
    fitted = fit_language_models(docs, max_grams=2 * n_kept)
    rare_ngrams = (
        [] if fitted.rare_grams is None else to_sorted_tuples(fitted.rare_grams)
    )
    for index, (text, model) in enumerate(
        zip(texts.values(), fitted.models, strict=True)
    ):
        ngrams, counts = np.unique(
            pack_ngrams(sliding_windows(f"   {text} ", 4)), return_counts=True
        )
        full_model = KneserNey.estimate(ngrams, counts, 4)
        retained_ngrams = ngrams[model.shares[-1].get(ngrams, 0.0) > 0]
        correction_bits = {
            ngram % 2**64: bits
            for ngram, language, bits in rare_ngrams
            if language == index
        }
        assert sorted([*retained_ngrams.tolist(), *correction_bits]) == ngrams.tolist()
        assert model.shares[-1].get(retained_ngrams, 0.0) == pytest.approx(
            full_model.shares[-1].get(retained_ngrams, 0.0)
        )
        np.testing.assert_equal(
            (model.shares[:-1], model.backoffs),
            (full_model.shares[:-1], full_model.backoffs),
        )
        for context in ngrams[::-40] >> np.uint64(16) << np.uint64(16):
            query_ngrams = context + np.arange(2**16, dtype=np.uint64)
            probabilities = model.probabilities(query_ngrams) * np.exp2(
                [correction_bits.get(ngram, 0) for ngram in query_ngrams.tolist()]
            )
            assert probabilities.sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("max_grams", [1, 300])
def test_results_are_independent_of_max_grams(spark, labelled, max_grams):
    texts = [
        generate_text(100, 40),
        generate_text(100, 40),
        generate_text(101, 3, "south"),
        generate_text(102, 40, "east"),
        "語言",
        "",
        None,
    ]
    full_models = fit_language_models(labelled)
    pruned_models = fit_language_models(labelled, max_grams=max_grams)
    assert pruned_models.limits == full_models.limits
    assert_same_rows(
        with_language(documents(spark, texts), pruned_models),
        with_language(documents(spark, texts), full_models),
    )


@pytest.mark.parametrize("max_grams", [2_000_000, 1_200])
def test_identifies_known_languages_and_rejects_unknown(spark, labelled, max_grams):
    models = fit_language_models(labelled, max_grams=max_grams)
    assert models.languages == ("north", "south")
    assert sum(len(model.shares[-1].hashes) for model in models.models) <= max_grams
    texts = [
        generate_text(100, 40),
        generate_text(101, 6, "south").upper(),
        generate_text(102, 40, "east"),
        "zzxq wvfg qqpf xkcd " * 9,
        None,
        "4 + 2",
    ]
    rows = rows_of(with_language(documents(spark, texts), models))
    assert [row["rejected"] for row in rows] == [False, False, True, True, True, True]
    assert [row["lang_pred"] for row in rows[:2] + rows[4:]] == [
        "north",
        "south",
        "und",
        "und",
    ]
    assert [row["score"] > 0.5 for row in rows] == [not row["rejected"] for row in rows]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_root, tmp_path
):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(medium_root, "documents")}
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_docs = [
        doc | {"lang": "secret"} if doc_id in held_out_ids else doc
        for doc_id, doc in docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    rows = rows_of(language_id(spark, str(tmp_path)))
    assert (
        len(rows) == len(docs)
        and {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    )
    assert all(0 <= row["score"] <= 1 and row["lang_pred"] != "secret" for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.005


def test_handles_edge_case_rows_and_tied_languages(spark):
    docs = make_edge_case_documents(spark)
    tied_docs = docs.where("lang IS NOT NULL").withColumn(
        "lang", explode(lit(["b", "a"]))
    )
    rows = rows_of(with_language(docs, fit_language_models(tied_docs)))
    assert [row["lang_pred"] for row in rows] == [
        "a" if any(map(str.isalpha, text or "")) else "und"
        for text in EDGE_CASE_ROW_TEXTS
    ]
    assert all(0 <= row["score"] < 0.51 for row in rows)


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    models = fit_language_models(documents(spark, []))
    result = with_language(documents(spark, ["words", "123"]), models)
    assert to_sorted_tuples(result, "lang_pred", "score", "rejected") == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert to_sorted_tuples(with_language(documents(spark, []), models)) == []
