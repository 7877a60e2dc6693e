import numpy as np
import pytest

from nextread.llm.arrays import Ragged, mix
from nextread.llm.dart_minhash import (
    compute_dart_signatures,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from nextread.llm.queries import minhash_dedup
from tests.llm.brute_force import shingle_counts, similarity_groups
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)
from tests.support import to_sorted_tuples


def expected_groups(texts: dict) -> list[tuple]:
    groups = similarity_groups(
        texts, {doc_id: shingle_counts(text) for doc_id, text in texts.items()}, 0.8
    )
    return sorted((doc_id, group, doc_id == group) for doc_id, group in groups.items())


@pytest.mark.parametrize("scale", [0.05, 1, 300])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(scale):
    weights = np.random.default_rng(1).exponential(scale, (2, 60))
    elements = Ragged(np.tile(mix(np.arange(60)), 2), np.array([0, 60, 120]))
    first, second = compute_dart_signatures(elements, weights.ravel(), 4_000)
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    elements = mix(np.arange(900))
    weights = np.arange(900) % 5 + 1
    batched = compute_dart_signatures(
        Ragged(elements, np.array([0, *range(0, 901, 3)])), weights, 64
    )
    single = compute_dart_signatures(
        Ragged(elements[-3:][::-1], np.array([0, 3])), weights[-3:][::-1], 64
    )
    assert not batched[0].any() and batched[1:].all()
    assert np.array_equal(batched[-1], single[0])


def test_groups_match_brute_force(spark, small_root, small_texts):
    assert to_sorted_tuples(minhash_dedup(spark, small_root)) == expected_groups(
        small_texts
    )


def test_groups_near_duplicates_transitively_and_ignores_shared_passages(spark):
    chain = [generate_text(1, 200)]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], step, 3))
    variants = [
        replace_random_words(generate_text(2, 150), seed, seed % 7)
        for seed in range(60)
    ]
    shared_passage_texts = [
        generate_text(3, 100) + " " + generate_text(seed, 40) for seed in range(10, 50)
    ]
    texts = dict(
        enumerate(
            [
                *reversed(chain),
                *variants,
                *shared_passage_texts,
                generate_text(1, 200).upper().replace(" ", "\n"),
            ]
        )
    )
    actual = to_sorted_tuples(find_near_duplicate_groups(documents(spark, texts)))
    assert actual == expected_groups(texts)
    assert [group for _, group, _ in actual[:7] + actual[-1:]] == [0] * 8
    assert all(is_kept for _, _, is_kept in actual[-41:-1])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert to_sorted_tuples(deduped_docs, "doc_id", "group_id") == [
        (doc_id, "own")
        for doc_id, _, is_kept in expected_groups(EDGE_CASE_TEXTS)
        if is_kept
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(find_near_duplicate_groups(documents(spark, []))) == []
