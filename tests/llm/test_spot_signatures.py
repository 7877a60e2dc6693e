import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from nextread.llm.spot_signatures import (
    SpotSigs,
    common_words,
    fingerprint,
    length_partition,
    jaccard_similarity,
    find_matching_groups,
)
from nextread.sources.scratch import create_small_dataframe
from tests.llm.brute_force import jaccard, similarity_groups
from tests.llm.made_up import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)
from tests.support import to_sorted_tuples


def tokenize_lowercase(text: str | None) -> list[str]:
    return [
        "".join(char.lower()[0] for char in word)
        for word in re.findall(r"[^\W_]+", text or "")
    ]


def expected_signatures(text: str | None, config: SpotSigs) -> Counter:
    words = tokenize_lowercase(text)
    n_anchors = sum(word in config.anchors for word in words)
    is_prose = (
        max(config.min_anchors, config.min_anchor_share * len(words))
        <= n_anchors
        < len(words)
    )
    signatures = Counter()
    for i, word in enumerate(words):
        if word in config.anchors or i == 0 or not is_prose:
            content_words = [
                next_word
                for next_word in words[i + 1 : i + 60]
                if next_word not in config.anchors or not is_prose
            ]
            signatures[
                word,
                *content_words[config.distance - 1 :: config.distance][
                    : config.chain_length
                ],
            ] += 1
    return signatures


def expected_groups(texts: dict, config: SpotSigs, threshold: float) -> list[tuple]:
    signatures = {
        doc_id: expected_signatures(text, config) for doc_id, text in texts.items()
    }
    return sorted(similarity_groups(texts, signatures, threshold).items())


def test_anchors_are_the_most_common_words(spark, small_texts):
    counts = Counter(
        word for text in small_texts.values() for word in tokenize_lowercase(text)
    )
    expected = sorted(sorted(counts, key=lambda word: (-counts[word], word))[:40])
    assert list(common_words(documents(spark, small_texts))) == expected
    assert common_words(documents(spark, ["B, b a! A c", None]), 1) == ("a",)


@pytest.mark.parametrize(
    "spots", [SpotSigs(COMMON_WORDS), SpotSigs(COMMON_WORDS, 2, 2), SpotSigs(())]
)
def test_fingerprint_similarity_matches_reference_jaccard(spark, spots):
    base_text = generate_text(1, 120)
    texts = [
        base_text,
        base_text.upper() + "!",
        f"{base_text} {base_text}",
        replace_random_words(base_text, 1, 9),
        generate_text(2, 120),
    ]
    texts += [
        "the of the and a the",
        "home news sport",
        "Home | News | Sport | Shop",
        generate_text(3, 50, "east"),
    ]
    pairs = create_small_dataframe(
        spark, combinations(texts, 2), "text string, other string"
    )
    scored_pairs = pairs.select(
        "*", jaccard_similarity(fingerprint(spots), fingerprint(spots, "other"))
    )
    for text, other, similarity in to_sorted_tuples(scored_pairs):
        assert similarity == pytest.approx(
            jaccard(expected_signatures(text, spots), expected_signatures(other, spots))
        )


def test_fingerprint_is_robust_to_navigation_boilerplate(spark):
    menu = " | ".join(generate_text(5, 150, "south").split())
    config = SpotSigs(COMMON_WORDS)
    pair = [(generate_text(1, 300), f"{menu}\n{generate_text(1, 300)}\n{menu}")]
    pair = create_small_dataframe(spark, pair, "text string, other string")
    assert (
        pair.select(
            jaccard_similarity(fingerprint(config), fingerprint(config, "other"))
        ).first()[0]
        > 0.9
    )


def test_empty_fingerprints_match_and_length_mismatches_are_pruned(spark):
    pairs = create_small_dataframe(
        spark,
        [([], []), ([], [1]), ([1], [1, 2]), ([1, 2, 3], [1, 2, 4])],
        "a array<bigint>, b array<bigint>",
    )
    assert [
        row[0]
        for row in pairs.select(jaccard_similarity(col("a"), col("b"), 0.8)).collect()
    ] == [1, 0, 0, 0.5]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_compatible_lengths_map_to_same_or_adjacent_partitions(spark, threshold):
    max_match_length = floor(col("id") / threshold + 1e-9)
    distance = length_partition(max_match_length, threshold) - length_partition(
        col("id"), threshold
    )
    assert spark.range(1, 50_000).agg(F.max(distance)).first()[0] <= 1


def test_groups_match_brute_force(spark, small_texts):
    near_duplicates = [
        replace_random_words(generate_text(2, 150 + seed), seed, seed % 12)
        for seed in range(70)
    ]
    texts = small_texts | dict(enumerate(near_duplicates, 1_000))
    docs = documents(spark, texts)
    config = SpotSigs(common_words(docs))
    assert to_sorted_tuples(find_matching_groups(docs, config)) == expected_groups(
        texts, config, 0.8
    )


def test_handles_edge_case_rows(spark):
    config = SpotSigs(COMMON_WORDS)
    assert to_sorted_tuples(
        find_matching_groups(make_edge_case_documents(spark), config, 0.44)
    ) == expected_groups(EDGE_CASE_TEXTS, config, 0.44)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        to_sorted_tuples(find_matching_groups(docs, SpotSigs(common_words(docs)))) == []
    )
