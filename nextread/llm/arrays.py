"""Vectorized batch text processing on flat NumPy arrays, avoiding per-character and per-word loops in tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

SPACE = 0x20
# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19


class Ragged(NamedTuple):
    """Ragged array of variable-length rows, where row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        sums = np.zeros(
            len(non_empty), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[mask], lengths_to_offsets(Ragged(mask, self.offsets).sums())
        )

    def to_lists(self) -> pa.ListArray:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def to_bytes(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Convert to an Arrow binary or string array in which each value holds one row's bytes."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            data_type or pa.binary(), len(offsets) - 1, buffers
        )


class WordSpans(NamedTuple):
    """Word boundaries, where word i is ``text.values[starts[i]:ends[i]]`` and ``offsets`` groups words by text."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_length: int | None = None) -> Ragged:
        """Compute a 64-bit hash of each word, truncating words to ``max_length`` if given."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        return Ragged(hash_spans(self.text.values, self.starts, ends), self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with ``0 <= j < counts[i]`` as two parallel arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stable ``argsort`` for non-negative integers. Sorting keys bit-packed with their index is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning integer codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of the array."""
    padded_bytes = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded_bytes) - 8, "<u8", padded_bytes, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``."""
    byte_lengths = (ends - starts) * data.itemsize
    n_blocks = (byte_lengths + 7) >> 3
    span_indices, block_offsets = expand_counts(n_blocks)
    block_offsets <<= 3
    blocks = sliding_uint64_view(data)[
        (starts * data.itemsize)[span_indices] + block_offsets
    ]
    blocks <<= (
        np.maximum(block_offsets + 8 - byte_lengths[span_indices], 0) << 3
    ).view(np.uint64)
    blocks += block_offsets.view(np.uint64) * GOLDEN_GAMMA
    return mix(
        Ragged(mix(blocks).view(np.int64), lengths_to_offsets(n_blocks)).sums()
        + byte_lengths
    )


def hash_windows(hashes: Ragged, width: int, *, keep_short: bool = False) -> Ragged:
    """Compute per-row rolling hashes of ``width`` values. With ``keep_short``, a shorter row forms a single window."""
    lengths = hashes.lengths
    window_counts = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    row_indices, window_offsets = expand_counts(window_counts)
    starts = hashes.offsets[row_indices] + window_offsets
    ends = starts + (np.minimum(lengths, width)[row_indices] if keep_short else width)
    size = len(hashes.values)
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(
        hashes.values * np.cumprod(np.full(size, MIX_MULTIPLIER_1)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(size, pow(int(MIX_MULTIPLIER_1), -1, 1 << 64), np.uint64)
    )
    return Ragged(
        mix((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        lengths_to_offsets(window_counts),
    )


def sort_rows(rows: Ragged) -> Ragged:
    values = rows.values.copy()
    for start, end in zip(
        rows.offsets[:-1].tolist(), rows.offsets[1:].tolist(), strict=True
    ):
        values[start:end].sort()
    return Ragged(values, rows.offsets)


def count_values_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts."""
    sorted_rows = sort_rows(rows)
    is_first = mark_run_starts(sorted_rows.values, sorted_rows.owners)
    return sorted_rows.where(is_first), np.diff(
        np.flatnonzero(is_first), append=len(is_first)
    )


def multisets_to_sets(hashes: Ragged) -> Ragged:
    """Convert multisets to sorted sets by hashing each value with its occurrence index.

    Cardinalities and intersection sizes are preserved.
    """
    distinct, counts = count_values_per_row(hashes)
    value_indices, occurrence_indices = expand_counts(counts)
    return sort_rows(
        Ragged(
            distinct.values[value_indices]
            + occurrence_indices.view(np.uint64) * GOLDEN_GAMMA,
            hashes.offsets,
        )
    )


def list_values(lists: pa.ListArray | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow column of numeric lists to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))


def as_byte_rows(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of an Arrow string or binary column, which must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def padded(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts into byte spans on ASCII whitespace, without normalizing. A newline is appended to each text."""
    text = as_byte_rows(padded(texts, "", "\n"))
    return _find_word_spans(
        text, (text.values != SPACE) & (text.values - np.uint8(0x09) > 0x0D - 0x09)
    )


def normalize_characters(texts: pa.Array, should_keep: Callable[[str], bool]) -> Ragged:
    """Map each character to a single lowercase code point, or to a space if ``should_keep`` rejects it."""
    code_points = np.frombuffer(
        as_byte_rows(texts).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lookup_table[code_points] = SPACE
    for code_point in np.flatnonzero(lookup_table).tolist():
        if should_keep(chr(code_point)):
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return Ragged(
        lookup_table.take(code_points),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def extract_normalized_words(texts: pa.Array) -> WordSpans:
    """Extract lowercase alphanumeric words, with positions measured in code points."""
    text = normalize_characters(padded(texts, "", " "), str.isalnum)
    return _find_word_spans(text, text.values != SPACE)


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a mask of length ``size`` that is true within the given ranges, which must be sorted and disjoint."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each row. Positions are global offsets, not relative to the row."""
    order = stable_argsort(starts)
    row_indices = row_indices[order]
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_range_start = mark_run_starts(row_indices)
    is_range_start[1:] |= starts[1:] > running_max_end[:-1]
    return (
        row_indices[is_range_start],
        starts[is_range_start],
        running_max_end[np.roll(is_range_start, -1)],
    )


def build_struct_lists(
    n_rows: int, row_indices: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row from flat field arrays sorted by row index."""
    structs = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(np.int32),
        structs,
    )


def iter_chunks(column: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text or list column into slices of whole rows, each with about ``chunk_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    chunk_starts = np.flatnonzero(
        mark_run_starts(
            lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // chunk_size
        )
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(column)])


def _find_word_spans(text: Ragged, word_mask: np.ndarray) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(text, starts, ends, np.searchsorted(starts, text.offsets))
