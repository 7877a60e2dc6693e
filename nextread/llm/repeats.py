"""Find duplicate hash keys at scale, shuffling about six bytes per key.

A corpus has as many word n-grams as words, too many to shuffle as rows. Each task packs its keys into one compressed
block per key range, and Spark groups the blocks by range. A task writes to at most ``2 ** HOP_BITS`` ranges to keep
blocks large at any corpus size; additional shuffles partition into finer ranges. Before each shuffle, duplicate keys
are resolved locally and only one representative is forwarded under that key, which prevents skew from hot keys.

Keys are truncated to their bucket prefix plus 32 bits. There are no false negatives, but about one in 4,000 unique keys
is a false positive, so callers must verify the results.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from nextread.llm.arrays import (
    Ragged,
    iter_chunks,
    expand_counts,
    mix,
    mark_run_starts,
    sort_rows,
    stable_argsort,
)
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of keys a task holds in memory at a time.
BUCKET_KEYS = 1 << 20
HOP_BITS = 10
TAG_BITS = 32

BLOCK_SCHEMA = "bucket bigint, block binary"
ARROW_BLOCK_SCHEMA = pa.schema({"bucket": pa.int64(), "block": pa.binary()})
# Row indices into a records array. PLACE holds the position, with its lowest bit flagging a known repeated key.
KEY, DOC, PLACE = range(3)
ONE = np.uint64(1)


def find_repeated_positions(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], Ragged],
    n_keys: int,
    *,
    across_documents: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``places``, the sorted positions of repeated keys, for each document that has any.

    ``docs`` has two columns: a unique ``doc_id`` and a value that ``extract_keys`` maps to uniformly distributed 64-bit
    keys. ``n_keys`` estimates the total key count. With ``across_documents``, repeats within one document do not count.
    """
    keys_per_bucket = BUCKET_KEYS
    bucket_bits = min((n_keys // keys_per_bucket).bit_length(), 64 - TAG_BITS)
    first_bits, *later_bits = [*range(HOP_BITS, bucket_bits, HOP_BITS), bucket_bits]
    mark_repeats = partial(
        _mark_repeated_keys, bucket_bits=bucket_bits, across_documents=across_documents
    )

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _read_records(batches, extract_keys, keys_per_bucket):
            records[KEY] = _leading_bits(records[KEY], bucket_bits + TAG_BITS)
            yield from _partition_by_key_range(
                mark_repeats(records), first_bits, bucket_bits
            ).to_batches()

    def repartition_blocks(blocks: DataFrame, range_bits: int) -> DataFrame:
        return blocks.groupBy("bucket").applyInArrow(
            lambda bucket: _partition_by_key_range(
                mark_repeats(_unpack_bucket(bucket)), range_bits, bucket_bits
            ),
            BLOCK_SCHEMA,
        )

    def shuffle_and_reduce(
        blocks: DataFrame, reducer: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        for range_bits in later_bits:
            blocks = repartition_blocks(blocks, range_bits)
        return blocks.groupBy("bucket").applyInArrow(
            lambda bucket: reducer(_unpack_bucket(bucket)), schema
        )

    def partition_repeats_by_doc(records: np.ndarray) -> pa.Table:
        records = mark_repeats(records)
        repeated = records[:, (records[PLACE] & ONE) == ONE]
        repeated[KEY] = _leading_bits(mix(repeated[DOC]), bucket_bits)
        return _partition_by_key_range(repeated, first_bits, bucket_bits)

    by_document = shuffle_and_reduce(
        docs.mapInArrow(emit_blocks, BLOCK_SCHEMA),
        partition_repeats_by_doc,
        BLOCK_SCHEMA,
    )
    return shuffle_and_reduce(
        by_document, _group_positions_by_document, "doc_id bigint, places array<int>"
    )


def _read_records(
    batches: Iterable[pa.RecordBatch],
    extract_keys: Callable[[pa.Array], Ragged],
    buffer_size: int,
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        doc_ids = batch.column(0).to_numpy().view(np.uint64)
        values = batch.column(1)
        for chunk in iter_chunks(values):
            keys = extract_keys(values[chunk])
            doc_idx, positions = expand_counts(keys.lengths)
            buffer.append(
                np.stack(
                    [
                        keys.values.view(np.uint64),
                        doc_ids[chunk][doc_idx],
                        positions.view(np.uint64) << ONE,
                    ]
                )
            )
            n_buffered += len(doc_idx)
            if n_buffered >= buffer_size:
                records = np.hstack(buffer)
                buffer = []
                n_buffered = 0
                yield records
    if n_buffered:
        yield np.hstack(buffer)


def _leading_bits(keys: np.ndarray, n_bits: int) -> np.ndarray:
    return keys & np.uint64(((1 << n_bits) - 1) << (64 - n_bits))


def _argsort_by_group(values: np.ndarray) -> np.ndarray:
    """Return indices that make equal 64-bit values adjacent, preserving input order within each group."""
    short_hashes = mix(values) >> np.uint64(len(values).bit_length() + 1)
    order = stable_argsort(short_hashes)
    if np.array_equal(
        mark_run_starts(short_hashes[order]), mark_run_starts(values[order])
    ):
        return order
    # Resolve the few truncated-hash collisions with a sort that is fast on nearly sorted input.
    return order[np.argsort(mix(values)[order], kind="stable")]


def _mark_repeated_keys(
    records: np.ndarray, bucket_bits: int, across_documents: bool
) -> np.ndarray:
    """Flag records with repeated keys in place, and re-key all but one record per repeated key by document."""
    order = _argsort_by_group(records[KEY])
    is_first = mark_run_starts(records[KEY, order])
    has_duplicates = ~(is_first & np.roll(is_first, -1))
    order = order[has_duplicates]
    is_first = is_first[has_duplicates]
    if across_documents:
        group_ids = np.cumsum(is_first) - 1
        doc_ids = records[DOC, order]
        is_cross_doc = (doc_ids != doc_ids[is_first][group_ids]) | (
            (records[PLACE, order] & ONE) == ONE
        )
        is_repeated = np.bincount(group_ids, is_cross_doc)[group_ids] > 0
        order = order[is_repeated]
        is_first = is_first[is_repeated]
    records[PLACE, order] |= ONE
    duplicate_idx = order[~is_first]
    records[KEY, duplicate_idx] = _leading_bits(
        mix(records[DOC, duplicate_idx]), bucket_bits
    )
    return records


def _partition_by_key_range(
    records: np.ndarray, range_bits: int, bucket_bits: int
) -> pa.Table:
    """Build one compressed block per key range. A range spanning several buckets is salted to pick one of them."""
    range_ids = (records[KEY] >> ONE >> np.uint64(63 - range_bits)).view(np.int64)
    order = stable_argsort(range_ids)
    salt_bits = bucket_bits - range_bits
    buckets, blocks = [], []
    compressor = zstandard.ZstdCompressor(level=1)
    for indices in np.split(order, np.flatnonzero(mark_run_starts(range_ids[order])))[
        1:
    ]:
        block = records.take(indices, axis=1)
        salt = int(mix(block[:, 0].sum(keepdims=True))[0]) % (1 << salt_bits)
        buckets.append(int(range_ids[indices[0]]) << salt_bits | salt)
        # Delta encoding followed by byte transposition yields mostly runs of zeros, which compress well.
        block[DOC:] = np.diff(block[DOC:], prepend=np.uint64(0))
        blocks.append(
            compressor.compress(
                block.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes()
            )
        )
    return pa.table([buckets, blocks], schema=ARROW_BLOCK_SCHEMA)


def _unpack_bucket(bucket: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    blocks = []
    for compressed in bucket["block"]:
        byte_planes = np.frombuffer(
            decompressor.decompress(compressed.as_buffer()), np.uint8
        ).reshape(3, 8, -1)
        block = byte_planes.transpose(0, 2, 1).copy().view(np.uint64).reshape(3, -1)
        np.cumsum(block[DOC:], axis=1, out=block[DOC:])
        blocks.append(block)
    return np.hstack(blocks)


def _group_positions_by_document(records: np.ndarray) -> pa.Table:
    order = _argsort_by_group(records[DOC])
    doc_ids = records[DOC, order].view(np.int64)
    group_starts = np.flatnonzero(mark_run_starts(doc_ids))
    positions = Ragged(
        (records[PLACE, order] >> ONE).astype(np.int32),
        np.append(group_starts, len(doc_ids)),
    )
    return pa.table(
        {"doc_id": doc_ids[group_starts], "places": sort_rows(positions).to_lists()}
    )
