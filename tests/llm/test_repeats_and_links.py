import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from nextread.llm import linking, repeats
from nextread.llm.arrays import list_values, mix
from nextread.llm.corpus import SHUFFLE_CLEANUP_SETTING, deduplicate_by_id, store
from nextread.sources.scratch import create_small_dataframe
from tests.llm.brute_force import similarity_groups, connected_components
from tests.llm.made_up import EDGE_CASE_TEXTS, make_edge_case_documents
from tests.support import to_sorted_tuples


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = make_edge_case_documents(spark)
    assert deduplicate_by_id(docs).columns == docs.columns
    assert to_sorted_tuples(deduplicate_by_id(docs), "doc_id", "text") == sorted(
        EDGE_CASE_TEXTS.items()
    )


def test_store_restores_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    assert store(spark.range(5).repartition(2), "numbers").count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value


@pytest.mark.parametrize("across_documents", [False, True])
def test_finds_repeated_keys_across_multiple_shuffle_rounds(
    spark, monkeypatch, across_documents
):
    monkeypatch.setattr(repeats, "BUCKET_KEYS", 200)
    monkeypatch.setattr(repeats, "HOP_BITS", 2)
    rng = np.random.default_rng(0)
    # Simulate skew: one hot key accounts for a third of all occurrences.
    keys_by_doc = {
        doc_id: mix(rng.integers(1, 9_000, size) * (rng.random(size) > 1 / 3))
        .view(np.int64)
        .tolist()
        for doc_id, size in zip(range(-50, 50), rng.integers(0, 100, 100), strict=True)
    }
    doc_ids_by_key = defaultdict(list)
    for doc_id, keys in keys_by_doc.items():
        for key in keys:
            doc_ids_by_key[key].append(doc_id)
    repeated_keys = {
        key
        for key, doc_ids in doc_ids_by_key.items()
        if len(set(doc_ids) if across_documents else doc_ids) > 1
    }
    expected_positions = {
        doc_id: [i for i, key in enumerate(keys) if key in repeated_keys]
        for doc_id, keys in keys_by_doc.items()
    }

    keys_df = create_small_dataframe(
        spark, keys_by_doc.items(), "doc_id bigint, keys array<bigint>"
    )
    result = repeats.find_repeated_positions(
        keys_df, list_values, 5_000, across_documents=across_documents
    )
    assert to_sorted_tuples(result) == [
        (doc_id, positions)
        for doc_id, positions in expected_positions.items()
        if positions
    ]


def test_hot_key_is_distributed_across_buckets():
    records = np.stack(
        [np.full(9_000, 7 << 60), np.arange(9_000), np.zeros(9_000)]
    ).astype(np.uint64)
    blocks = repeats._partition_by_key_range(
        repeats._mark_repeated_keys(records, 4, False), 4, 4
    )
    assert (
        max(
            repeats._unpack_bucket(blocks.slice(i, 1)).shape[1]
            for i in range(len(blocks))
        )
        < 9_000 / 12
    )


def test_finds_connected_components_in_long_chains_and_star_graphs(spark):
    ids = random.Random(4).sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:120], ids[1:121], strict=True),
        *((ids[200], leaf_id) for leaf_id in ids[201:]),
        (ids[150], ids[151]),
    ]
    edges_df = create_small_dataframe(
        spark,
        [sorted(edge, reverse=True) for edge in edges * 2],
        "doc_id bigint, group_id bigint",
    )
    expected = {
        doc_id: group_id
        for doc_id, group_id in connected_components(ids, edges).items()
        if doc_id != group_id
    }
    assert to_sorted_tuples(linking.find_connected_components(edges_df)) == sorted(
        expected.items()
    )


def test_splitting_bucket_into_blocks_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", 25)
    monkeypatch.setattr(linking, "FEATURES_PER_PRODUCT", 16)
    rng = random.Random(5)
    # A dense cluster, outliers that can only match each other, and a pair exactly at the threshold.
    feature_sets = [rng.sample(range(40), 38) for _ in range(80)] + [
        rng.sample(range(30, 45), 9) for _ in range(90)
    ]
    feature_sets = dict(
        enumerate([*feature_sets, list(range(100, 109)), list(range(101, 110))])
    )
    features_df = create_small_dataframe(
        spark, feature_sets.items(), "doc_id bigint, features array<bigint>"
    )
    candidates = linking.filter_shared_buckets(
        features_df.selectExpr("1L AS bucket", "doc_id")
    )
    expected = similarity_groups(
        {key: str(key) for key in feature_sets},
        {key: Counter(features) for key, features in feature_sets.items()},
        0.8,
    )
    assert expected[171] == 170 and 20 < len(set(expected.values())) < 80
    result = linking.find_similar_groups(candidates, features_df, 0.8)
    assert to_sorted_tuples(result) == [
        (doc_id, group_id)
        for doc_id, group_id in expected.items()
        if doc_id != group_id
    ]
