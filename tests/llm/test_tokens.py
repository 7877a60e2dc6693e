import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from nextread.llm.arrays import as_byte_rows
from nextread.llm.bpe import TOKENIZER_DIR_ENV_VAR, load_tokenizer
from nextread.llm.token_trees import (
    LEAF_BYTES,
    apply_edits,
    with_edit_log,
    with_token_trees,
)
from nextread.sources.scratch import materialize, create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_ROW_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows_of, to_sorted_tuples

PIECES = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "ll",
    "the",
    "a",
    "é",
    "文",
    "📰",
]
PIECES += ["12", "!", "...", "<|endoftext|>", "<", "\0"]
LOG_SCHEMA = "doc_id bigint, edit_no int, start int, n_deleted int, inserted string"


def assert_valid_sum_tree(sums: list[int]) -> None:
    assert all(
        sums[node] == sums[2 * node] + sums[2 * node + 1]
        for node in range(1, len(sums) // 2)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, true_ids, texts):
    byte_rows = as_byte_rows(pa.array(texts))
    assert tokenizer.encode(byte_rows).to_lists().to_pylist() == list(
        map(true_ids, texts)
    )
    assert tokenizer.count(byte_rows).tolist() == [
        len(true_ids(text)) for text in texts
    ]


def test_special_token_matching_is_optional_and_unsupported_tokenizers_raise(
    spark, tokenizer
):
    assert len(tokenizer.encode_one("<|endoftext|>")) == 1
    assert (
        len(
            load_tokenizer(spark, match_special_tokens=False).encode_one(
                "<|endoftext|>"
            )
        )
        > 1
    )
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_tokenizer(
            spark, os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )


def test_materialized_trees_stay_consistent_after_random_edits(
    spark, tokenizer, true_ids
):
    rng = random.Random(6)

    def generate_fragment(n_pieces: int) -> str:
        return "".join(rng.choices(PIECES, k=n_pieces))

    texts = {
        doc_id: rng.choice(
            [generate_fragment(doc_id * 4), generate_text(doc_id, doc_id * 2)]
        )
        for doc_id in range(120)
    }
    docs = with_token_trees(documents(spark, texts), tokenizer)
    for _ in range(2):
        edit_log = []
        for doc_id in list(texts)[::2] + list(texts)[::3] * 30:
            text = texts[doc_id]
            start = rng.randint(0, len(text))
            n_deleted = rng.choice([0, 0, 1, 1, 2, 5, 40, 400])
            inserted = generate_fragment(rng.choice([0, 0, 1, 1, 2, 3, 30, 700]))
            edit_log.append((doc_id, len(edit_log), start, n_deleted, inserted))
            texts[doc_id] = text[:start] + inserted + text[start + n_deleted :]
        docs = materialize(
            apply_edits(
                with_edit_log(
                    docs, create_small_dataframe(spark, edit_log * 2, LOG_SCHEMA)
                ),
                tokenizer,
            ),
            "trees",
        )
    for row in rows_of(docs):
        assert row["text"] == texts[row["doc_id"]]
        assert (row["n_tokens"], row["tree_chars"][1]) == (
            len(true_ids(row["text"])),
            len(row["text"]),
        )
        assert_valid_sum_tree(row["tree_chars"])
        assert_valid_sum_tree(row["tree_tokens"])


def test_small_edit_to_long_document_retokenizes_only_nearby_text(
    spark, tokenizer, true_ids
):
    text = generate_text(1, 20_000)
    docs = with_token_trees(documents(spark, [text]), tokenizer)
    (row,) = rows_of(
        apply_edits(
            with_edit_log(
                docs,
                create_small_dataframe(spark, [(0, 0, 70_000, 3, " new ")], LOG_SCHEMA),
            ),
            tokenizer,
        )
    )
    assert row["token_change"] == len(true_ids(row["text"])) - len(true_ids(text))
    assert row["n_chars_encoded"] < 3 * LEAF_BYTES


def test_handles_edge_case_rows_and_edits(spark, tokenizer, true_ids):
    edits = "array(NULL, struct(NULL, NULL, NULL), struct(-5, -1, 'A'), struct(2000000000, 9, ' z'))"
    edits = expr(edits).cast(
        "array<struct<start: int, n_deleted: int, inserted: string>>"
    )
    docs = with_token_trees(make_edge_case_documents(spark), tokenizer).withColumn(
        "edits", edits
    )
    edited = apply_edits(docs, tokenizer).toArrow()
    counts_before, counts_after = (
        np.array(
            [len(true_ids(template.format(text or ""))) for text in EDGE_CASE_ROW_TEXTS]
        )
        for template in ("{}", "A{} z")
    )
    assert edited["n_tokens"].to_pylist() == counts_after.tolist()
    assert edited["token_change"].to_pylist() == (counts_after - counts_before).tolist()
    assert to_sorted_tuples(apply_edits(docs.limit(0), tokenizer)) == []
