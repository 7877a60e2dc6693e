import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from nextread.llm.packing_plan import _linear_groups, plan_slots
from nextread.llm.queries import sequence_packing
from nextread.operators import ordering
from tests.llm.made_up import EDGE_CASE_ROW_TEXTS, documents, make_edge_case_documents
from tests.support import rows_of, to_sorted_tuples


def count_sequences(pieces: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram: np.ndarray, n_groups: int) -> int:
    slots = plan_slots(histogram, n_groups)
    return max(
        slot.first_sequence + (slot.end_rank - slot.first_rank) // slot.per_sequence
        for slot in slots
    )


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    sizes, demands = _linear_groups(
        np.bincount([2, 5, 6, 6, 7, 8, 9, 10], minlength=11), 3, small_length=3
    )
    assert (sizes.tolist(), demands.tolist()) == ([9, 7, 6], [2, 2, 2])


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 20))
def test_plan_assigns_every_piece_exactly_once(counts, n_groups):
    histogram = (
        np.bincount(list(counts), list(counts.values()), 61).astype(int)
        if counts
        else np.zeros(61, int)
    )
    pieces = []
    for slot in plan_slots(histogram, n_groups):
        for sequence_index, piece_index in (
            divmod(rank, slot.per_sequence)
            for rank in range(slot.end_rank - slot.first_rank)
        ):
            offset = slot.first_offset + piece_index * slot.length
            pieces.append(
                {
                    "sequence_id": slot.first_sequence + sequence_index,
                    "offset": offset,
                    "length": slot.length,
                }
            )
    assert Counter(piece["length"] for piece in pieces) == counts
    count_sequences(pieces, 60)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    # On these lengths, best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert count_planned_sequences(histogram, 16) == pytest.approx(9 * 10**9, rel=1e-6)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 200_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 100_000
    assert len(plan_slots(histogram, 128)) < 20_000
    assert (
        count_planned_sequences(histogram, 128)
        < 1.001 * (histogram @ np.arange(2049)) / 2048
    )


def test_query_splits_and_packs_every_document(
    spark, small_root, small_texts, true_ids
):
    expected = []
    for doc_id, text in small_texts.items():
        ids = np.array([*true_ids(text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    result = sequence_packing(spark, small_root).toArrow()
    assert to_sorted_tuples(
        result, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        count_sequences(rows_of(result), 2048)
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 2
    )


def test_edge_case_rows_round_trip_through_packing(
    spark, tokenizer, true_ids, monkeypatch
):
    # Nearly all pieces have the same length, so their ranks are computed across multiple slices.
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 100)
    packed_df = pack_pieces(
        split_into_pieces(make_edge_case_documents(spark), tokenizer, 256), 256
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in rows_of(assemble_sequences(packed_df))
    }
    pieces = rows_of(packed_df)
    assert count_sequences(pieces, 256) == len(sequences)
    actual = Counter(
        tuple(sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]])
        for piece in pieces
    )
    doc_token_ids = [(*true_ids(text), 0) for text in EDGE_CASE_ROW_TEXTS]
    assert actual == Counter(
        ids[max(end - 256, 0) : end]
        for ids in doc_token_ids
        for end in range(len(ids), 0, -256)
    )


def test_empty_input_returns_no_rows_and_oversized_pieces_raise(spark, tokenizer):
    assert (
        to_sorted_tuples(
            pack_pieces(split_into_pieces(documents(spark, []), tokenizer))
        )
        == []
    )
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 2"):
        pack_pieces(
            split_into_pieces(documents(spark, ["far too many tokens"]), tokenizer),
            capacity=2,
        )
