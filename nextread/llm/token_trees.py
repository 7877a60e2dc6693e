"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. Leaves are short runs of complete pre-tokens, and each node stores its subtree's
character and token counts. An edit finds the affected leaves by character offset, re-encodes only those, and updates
their ancestors. The root holds the document's token count, identical to that of a full re-encode of the edited text.

A tree is two arrays in heap order: node 1 is the root, the children of node i are 2i and 2i + 1, and the second half of
each array holds the leaves, with unused leaves set to zero. Trees are plain columns and can be stored with the texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from nextread.llm.arrays import (
    Ragged,
    as_byte_rows,
    expand_counts,
    list_values,
    lengths_to_offsets,
    mark_run_starts,
)
from nextread.llm.bpe import BATCH_BYTES, ByteBpe
from nextread.llm.corpus import chunked_udf, whole_text, with_fields
from nextread.operators.joins import join_lookup
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_BYTES = 128
# Rebuild a tree from its stored counts when an edit would pack more than this many leaves into one slot.
MAX_LEAF_LOAD_FACTOR = 4
# A leaf starts with a space and the next character. Its start boundary is valid only while both are unchanged.
CUT_CONTEXT = 2

TREE_SCHEMA = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"
EDITED_SCHEMA = (
    f"text string, {TREE_SCHEMA}, token_change bigint, n_chars_encoded bigint"
)


@dataclass
class TokenTree:
    chars: list[int]
    tokens: list[int]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. For empty text, this is the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if self.chars[node + 1] and position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace_leaves(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` (inclusive) and update their ancestors' sums."""
        n_slots = last - first + 1
        per_slot = max(-(-len(chars) // n_slots), 1)
        if per_slot > MAX_LEAF_LOAD_FACTOR:
            self._lay_out(first, last, chars, tokens)
            return
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            sums[first : last + 1] = [
                sum(values[slot * per_slot : (slot + 1) * per_slot])
                for slot in range(n_slots)
            ]
        self._sum_above(first, last)

    def _lay_out(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            leaves = [
                size
                for size in sums[len(sums) // 2 : first] + values + sums[last + 1 :]
                if size
            ]
            width = 1 << (len(leaves) - 1).bit_length()
            sums[:] = [0] * width + leaves + [0] * (width - len(leaves))
        self._sum_above(len(self.chars) // 2, len(self.chars) - 1)

    def _sum_above(self, first: int, last: int) -> None:
        chars, tokens = self.chars, self.tokens
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                chars[node] = chars[2 * node] + chars[2 * node + 1]
                tokens[node] = tokens[2 * node] + tokens[2 * node + 1]


def with_token_trees(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or overwrite ``n_tokens`` and the segment tree columns ``tree_chars`` and ``tree_tokens``.

    Rows are processed independently, without deduplication. Null text is treated as empty and has no tokens.
    """

    def build_trees(column: pa.Array) -> dict:
        text = as_byte_rows(column)
        leaves = Ragged(text.values, _leaf_bounds(text, tokenizer))
        offsets = np.searchsorted(leaves.offsets, text.offsets)
        chars = _build_sum_trees(
            Ragged(pc.utf8_length(leaves.to_bytes(pa.string())).to_numpy(), offsets)
        )
        tokens = _build_sum_trees(Ragged(tokenizer.count(leaves), offsets))
        n_tokens = tokens.values[tokens.offsets[:-1] + 1]
        return {
            "n_tokens": n_tokens,
            "tree_chars": chars.to_lists(),
            "tree_tokens": tokens.to_lists(),
        }

    return with_fields(
        docs, chunked_udf(build_trees, TREE_SCHEMA, BATCH_BYTES)(whole_text())
    )


def with_edit_log(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits`` from a table of ``doc_id``, ``edit_no``, ``start``, ``n_deleted`` and ``inserted``.

    Each document's edits are sorted by ``edit_no``, with ties broken by the remaining fields. Log rows are
    deduplicated, and those with a null ``doc_id`` are ignored. ``edits`` is null for documents with no edits.
    """
    edit = struct("edit_no", "start", "n_deleted", "inserted")
    edits = (
        edit_log.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    return join_lookup(docs.drop("edits"), edits, "doc_id")


def apply_edits(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply ``edits`` to documents that have token trees, updating ``text``, ``n_tokens`` and the tree.

    ``edits`` is an array of structs, applied in order. Each replaces ``n_deleted`` code points at ``start`` with
    ``inserted``; offsets refer to the text after the preceding edits. Ranges are clipped to the text. Null numbers are
    treated as 0 and null strings as empty; a null edit or array is a no-op. Adds ``token_change`` and
    ``n_chars_encoded``, the number of characters re-encoded.
    """

    def apply_batch_edits(
        column: pa.Array, chars: pa.Array, tokens: pa.Array, edit_lists: pa.Array
    ) -> dict:
        texts = column.to_pylist()
        trees = list(map(TokenTree, _to_python_lists(chars), _to_python_lists(tokens)))
        n_tokens_before = np.array([tree.tokens[1] for tree in trees])
        n_encoded = np.zeros(len(texts), np.int64)
        for row, edits in enumerate(edit_lists.to_pylist()):
            for edit in filter(None, edits or ()):
                texts[row], n_chars = _apply_edit(
                    texts[row], trees[row], edit, tokenizer
                )
                n_encoded[row] += n_chars
        n_tokens_after = np.array([tree.tokens[1] for tree in trees])
        return {
            "text": texts,
            "n_tokens": n_tokens_after,
            "tree_chars": [tree.chars for tree in trees],
            "tree_tokens": [tree.tokens for tree in trees],
            "token_change": n_tokens_after - n_tokens_before,
            "n_chars_encoded": n_encoded,
        }

    edited = chunked_udf(apply_batch_edits, EDITED_SCHEMA)(
        whole_text(), "tree_chars", "tree_tokens", "edits"
    )
    return with_fields(docs, edited).drop("edits")


def _apply_edit(
    text: str, tree: TokenTree, edit: dict, tokenizer: ByteBpe
) -> tuple[str, int]:
    """Update the tree in place and return the edited text and the number of characters re-encoded."""
    start = min(max(edit["start"] or 0, 0), len(text))
    end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
    first, region_start = tree.leaf_at(max(start - CUT_CONTEXT, 0))
    last, last_start = tree.leaf_at(max(end - 1, 0))
    region_end = last_start + tree.chars[last]
    region = text[region_start:start] + (edit["inserted"] or "") + text[end:region_end]
    if first == last and len(region) <= 2 * LEAF_BYTES:
        leaves = [region]
    else:
        data = np.frombuffer(region.encode(), np.uint8)
        bounds = _leaf_bounds(Ragged(data, np.array([0, len(data)])), tokenizer)
        leaves = Ragged(data, bounds).to_bytes(pa.string()).to_pylist()
    tree.replace_leaves(
        first,
        last,
        list(map(len, leaves)),
        [len(tokenizer.encode_one(leaf)) for leaf in leaves],
    )
    return text[:region_start] + region + text[region_end:], len(region)


def _leaf_bounds(text: Ragged, tokenizer: ByteBpe) -> np.ndarray:
    """Return all text boundaries, plus the earliest split point in each ``LEAF_BYTES`` block after a text's first."""
    is_split = tokenizer.segment_starts(text.values)
    is_split[text.offsets[text.offsets > 0] - 1] = False
    split_points = np.flatnonzero(is_split)
    row_ids = Ragged(split_points, np.searchsorted(split_points, text.offsets)).owners
    block_ids = (split_points - text.offsets[row_ids]) // LEAF_BYTES
    return np.union1d(
        text.offsets,
        split_points[mark_run_starts(row_ids, block_ids) & (block_ids > 0)],
    )


def _build_sum_trees(leaves: Ragged) -> Ragged:
    """Build a sum segment tree for each row of leaf values."""
    n_leaves = leaves.lengths
    widths = 1 << np.frexp(np.maximum(n_leaves - 1, 0))[1].astype(np.int64)
    row, node = expand_counts(2 * widths)
    n_slots = widths[row] >> np.maximum(np.frexp(node)[1] - 1, 0)
    first = node * n_slots - widths[row]
    cumsum = lengths_to_offsets(leaves.values)
    low, high = (
        cumsum[leaves.offsets[row] + np.clip(bound, 0, n_leaves[row])]
        for bound in (first, first + n_slots)
    )
    return Ragged((high - low).astype(np.int32), lengths_to_offsets(2 * widths))


def _to_python_lists(lists: pa.Array) -> list[list[int]]:
    values, offsets = list_values(lists)
    return [row.tolist() for row in np.split(values, offsets[1:-1])]
