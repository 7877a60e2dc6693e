"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A BWT lists the symbol preceding each suffix of a collection, in sorted suffix order. Per-shard BWTs are merged without
re-sorting the suffixes (Holt and McMillan, 2014): an *interleave* records which shard's row comes next, and each pass
over it orders the suffixes by a few more symbols. The depth at which two adjacent suffixes first differ gives their
longest common prefix (LCP) length, and rows that differ from both neighbours are skipped in later passes
(Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from nextread.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    lengths_to_offsets,
    mark_run_starts,
    stable_argsort,
)
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# String terminator. Bytes are incremented to reserve this value, which is safe because UTF-8 never contains 0xFF.
END = 0
# Maximum number of symbols that fit in a 64-bit sort key alongside a row index.
MAX_STRIDE = 5


class MergedIndex(NamedTuple):
    """Generalized suffix array over the strings of all shards. String ids are consecutive across shards."""

    strings: np.ndarray
    starts: np.ndarray
    # LCP array: the length of the prefix that each suffix shares with the previous one.
    common: np.ndarray
    string_lengths: np.ndarray


def transform(strings: Ragged) -> np.ndarray:
    """Compute the BWT of a shard of byte strings. Ties between equal suffixes are broken by input order."""
    symbols = np.insert(strings.values + np.uint8(1), strings.offsets[1:], END)
    return symbols[_build_suffix_array(symbols) - 1]


def possible_strides(n_rows: int, depth: int) -> list[int]:
    return [
        stride
        for stride in range(1, MAX_STRIDE + 1)
        if depth % stride == 0 and n_rows < 1 << (63 - 8 * stride)
    ]


def merge(shards: Sequence[np.ndarray], depth: int, stride: int = 1) -> MergedIndex:
    """Merge per-shard BWTs, resolving suffix order and LCP lengths up to ``depth`` symbols.

    Each pass processes ``stride`` symbols, which must divide ``depth``. LCP lengths are rounded down to a multiple of
    ``stride``.
    """
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    bwt = np.concatenate(shards)
    if stride not in possible_strides(len(bwt), depth):
        raise ValueError(
            f"cannot merge {len(bwt)} rows to depth {depth} in strides of {stride}"
        )
    # Per row: the row of the suffix starting one symbol later (psi) or earlier (LF mapping), and its first symbol.
    psi = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(offsets[:-1], shards, strict=True)
        ]
    )
    lf_mapping = np.empty_like(psi)
    lf_mapping[psi] = np.arange(len(bwt))
    heads = bwt.take(psi)
    interleave, lcp = _refine_interleave(
        *_stride_steps(heads, psi, stride), depth, stride
    )
    string_ids, suffix_lengths, lengths = _locate_rows(
        bwt, lf_mapping, np.flatnonzero(heads == END)
    )
    string_ids = string_ids.take(interleave)
    return MergedIndex(
        string_ids,
        lengths.take(string_ids) - suffix_lengths.take(interleave),
        lcp,
        lengths,
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    keys = (
        sliding_uint64_view(symbols).byteswap() >> np.uint64(64 - 8 * MAX_STRIDE)
    ).view(np.int64)
    ends = np.flatnonzero(symbols == END)
    for distance in range(MAX_STRIDE - 1):
        keys[ends[ends >= distance] - distance] &= -1 << 8 * (MAX_STRIDE - distance)
    suffix_array = stable_argsort(keys)
    keys = keys.take(suffix_array)
    is_block_start = mark_run_starts(keys) | (keys.astype(np.uint8) == END)
    ranks = np.empty(len(symbols), np.int64)
    positions = np.arange(len(symbols))
    suffixes = suffix_array
    prefix_length = MAX_STRIDE
    while len(positions):
        ranks[suffixes] = np.maximum.accumulate(positions * is_block_start)
        tied = np.flatnonzero(_is_tied(is_block_start))
        positions = positions.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(suffixes) * len(symbols) + ranks.take(
            suffixes + prefix_length
        )
        order = stable_argsort(keys)
        suffix_array[positions] = suffixes = suffixes.take(order)
        is_block_start = mark_run_starts(keys.take(order))
        prefix_length *= 2
    return suffix_array


def _is_tied(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block contains more than one row."""
    is_singleton = is_block_start.copy()
    is_singleton[:-1] &= is_block_start[1:]
    return ~is_singleton


def _stride_steps(
    heads: np.ndarray, psi: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first ``stride`` symbols as a packed, ``END``-padded integer and the remaining suffix's row."""
    tail_rows = psi = np.where(heads == END, np.arange(len(heads)), psi)
    prefixes = heads.astype(np.int64)
    for _ in range(stride - 1):
        prefixes <<= 8
        prefixes |= heads.take(tail_rows)
        tail_rows = psi.take(tail_rows)
    return prefixes, tail_rows


def _refine_interleave(
    prefixes: np.ndarray, tail_rows: np.ndarray, depth: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of all shards in merged order and the corresponding LCP array."""
    interleave = stable_argsort(prefixes)
    has_full_prefix = prefixes.astype(np.uint8) != END
    # Per row: the row of the suffix ``stride`` symbols longer, with those symbols in the high bits; 0 if there is none.
    row_bits = len(prefixes).bit_length()
    full_prefix_rows = np.flatnonzero(has_full_prefix)
    extensions = np.zeros(len(prefixes), np.int64)
    extensions[tail_rows.take(full_prefix_rows)] = (
        prefixes.take(full_prefix_rows) << row_bits | full_prefix_rows
    )

    has_full_prefix = has_full_prefix.take(interleave)
    lcp = (
        has_full_prefix & ~mark_run_starts(prefixes.take(interleave))
    ) * np.min_scalar_type(depth).type(depth)
    # Active read and write positions for the next pass.
    sources = np.arange(len(prefixes))
    targets = np.flatnonzero(has_full_prefix)
    for sorted_depth in range(stride, depth, stride):
        extended = extensions.take(interleave.take(sources))
        is_block_start = lcp.take(sources) < depth
        order = stable_argsort(extended >> row_bits)[len(sources) - len(targets) :]
        interleave[targets] = extended.take(order) & ((1 << row_bits) - 1)
        boundaries = targets.compress(
            mark_run_starts(np.cumsum(is_block_start, dtype=np.int32).take(order))
        )
        lcp[boundaries] = np.minimum(lcp.take(boundaries), sorted_depth)
        is_tied = _is_tied(is_block_start)
        sources = sources.compress(is_tied)
        targets = targets.compress(is_tied.take(order))
    return interleave, lcp


def _locate_rows(
    bwt: np.ndarray, lf_mapping: np.ndarray, end_rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Traverse all strings backwards to recover each row's string id and suffix length, and each string's length."""
    string_ids = np.empty(len(bwt), np.int32)
    suffix_lengths = np.empty(len(bwt), np.int32)
    lengths = np.zeros(len(end_rows), np.int64)
    rows = end_rows
    active_ids = np.arange(len(end_rows))
    n_steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], lengths[active_ids] = (
            active_ids,
            n_steps,
            n_steps,
        )
        has_previous = bwt.take(rows) != END
        rows = lf_mapping.take(rows[has_previous])
        active_ids = active_ids[has_previous]
        n_steps = n_steps + 1
    return string_ids, suffix_lengths, lengths
