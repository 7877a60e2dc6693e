import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm import suffix_dedup
from nextread.llm.arrays import as_byte_rows
from nextread.llm.bwt import MAX_STRIDE, merge, transform
from nextread.llm.queries import suffix_dedup as query
from nextread.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import remove_duplicate_byte_spans
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of, to_sorted_tuples

SHARDS = st.lists(
    st.lists(st.text("abé\0", max_size=14).map(str.encode), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)


def cuts(result) -> dict:
    return {
        row["doc_id"]: (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept"],
        )
        for row in rows_of(result)
    }


def test_bwt_matches_known_example():
    symbols = transform(as_byte_rows(pa.array(["banana"])))
    assert bytes(symbol - 1 if symbol else ord("$") for symbol in symbols) == b"annb$aa"


@settings(deadline=None, database=None, derandomize=True)
@given(SHARDS, st.integers(1, 12), st.integers(1, MAX_STRIDE))
def test_bwt_merge_produces_suffix_and_lcp_arrays(shards, n_passes, stride):
    depth = n_passes * stride
    index = merge(
        [transform(as_byte_rows(pa.array(shard))) for shard in shards], depth, stride
    )
    strings = [string for shard in shards for string in shard]
    suffixes = [
        strings[string_id][start : start + depth]
        for string_id, start in zip(index.strings, index.starts, strict=True)
    ]
    assert suffixes == sorted(
        string[start : start + depth]
        for string in strings
        for start in range(len(string) + 1)
    )
    assert index.common.tolist() == [
        0,
        *(len(commonprefix(pair)) // stride * stride for pair in pairwise(suffixes)),
    ]


def test_query_matches_brute_force(spark, small_root, small_texts):
    expected = []
    for doc_id, (spans, deduped_bytes) in remove_duplicate_byte_spans(
        small_texts, 50
    ).items():
        n_bytes = len(small_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped_bytes),
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        )
    assert to_sorted_tuples(query(spark, small_root)) == expected


@pytest.mark.parametrize("min_bytes", [8, 50])
def test_matches_brute_force_with_many_buckets_and_hot_anchors(
    spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(suffix_dedup, "MAX_ANCHOR_FRAGMENTS", 4)
    rng = random.Random(2)
    source_text = generate_text(1, 150)

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(30, 90)]

    texts = {
        rng.randrange(10**6): sample_substring()
        + generate_text(seed, seed % 3)
        + sample_substring()
        + "ab" * seed
        for seed in range(80)
    }
    assert cuts(
        remove_repeated_bytes(documents(spark, texts), min_bytes)
    ) == remove_duplicate_byte_spans(texts, min_bytes)


def test_match_boundary_conditions(spark):
    min_match = "".join(f"{number:02}" for number in range(25))
    texts = [
        f"é{min_match}é",
        min_match[:49],
        min_match[:25],
        min_match[25:],
        f"<{min_match}>",
        f"ĩ{min_match}è",
        "own text " * 20,
    ]
    actual = cuts(remove_repeated_bytes(documents(spark, texts), whole_characters=True))
    assert [actual[doc_id][1].decode() for doc_id in range(7)] == [
        *texts[:4],
        "<>",
        "ĩè",
        texts[6],
    ]


def test_handles_edge_case_rows(spark):
    result = remove_repeated_bytes(make_edge_case_documents(spark)).toArrow()
    assert len(result) == len(EDGE_CASE_TEXTS)
    assert cuts(result) == remove_duplicate_byte_spans(EDGE_CASE_TEXTS, 50)
    assert set(to_sorted_tuples(result, "starts", "row", "a.b")) == {
        ("own", "own", "own")
    }


def test_empty_input_returns_no_rows(spark):
    assert cuts(remove_repeated_bytes(documents(spark, []))) == {}
