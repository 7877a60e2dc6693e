import hashlib
import random

import pytest

from nextread.llm import repeats
from nextread.llm.de_bruijn import remove_repeated_passages, find_repeated_passages
from nextread.llm.queries import substring_dedup
from tests.llm.brute_force import remove_repeated_windows, split_words
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.llm.test_suffix_dedup import cuts
from tests.support import to_sorted_tuples


def test_substring_dedup_matches_brute_force(spark, small_root, small_texts):
    expected = []
    for doc_id, (_, deduped_text) in remove_repeated_windows(small_texts, 35).items():
        n_words = len(split_words(small_texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(split_words(deduped_text)),
                hashlib.sha256(deduped_text.encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(substring_dedup(spark, small_root)) == sorted(expected)


def test_paths_are_compacted_between_junctions(spark):
    texts = ["x a b c d e f y", "a b\tc d e f", "z c d e f", "a b", "c"]
    passages = find_repeated_passages(documents(spark, texts), 3)
    assert to_sorted_tuples(passages, "doc_id", "start", "n_words", "n_copies") == [
        (0, 1, 4, 2),
        (0, 3, 4, 3),
        (1, 0, 4, 2),
        (1, 2, 4, 3),
        (2, 1, 4, 3),
    ]


@pytest.mark.parametrize(
    "tag_bits", [32, 11], ids=["rare collisions", "constant collisions"]
)
def test_cyclic_graph_matches_brute_force_despite_hash_collisions(
    spark, monkeypatch, tag_bits
):
    monkeypatch.setattr(repeats, "TAG_BITS", tag_bits)
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(60)))
        for doc_id in range(60)
    }
    texts |= {60: "p q r " * 9, 61: "s " * 7, 62: "t " * 8}
    assert cuts(
        remove_repeated_passages(documents(spark, texts), 7)
    ) == remove_repeated_windows(texts, 7)


def test_handles_edge_case_rows(spark):
    result = remove_repeated_passages(make_edge_case_documents(spark)).toArrow()
    assert len(result) == len(EDGE_CASE_TEXTS)
    assert cuts(result) == remove_repeated_windows(EDGE_CASE_TEXTS, 35)
    assert set(to_sorted_tuples(result, "starts", "row", "a.b")) == {
        ("own", "own", "own")
    }


def test_empty_input_returns_no_rows(spark):
    assert cuts(remove_repeated_passages(documents(spark, []))) == {}
