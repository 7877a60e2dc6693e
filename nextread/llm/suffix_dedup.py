"""Remove long byte substrings that occur in an earlier document, using merged Burrows-Wheeler transforms (BWTs).

A suffix array over the whole corpus does not fit on one machine, so the corpus is partitioned without losing matches:

1. The *anchor* (minimizer) of a ``min_bytes`` window is the minimum hash of its shorter substrings, so equal windows
   have equal anchors. Consecutive windows with the same anchor form a *fragment*. A fragment whose anchor occurs in no
   other document cannot contain a match and is dropped.
2. Distinct fragments are bucketed by anchor and sharded by content. Each shard's BWT is computed independently.
3. The shard BWTs of each bucket are merged. Suffix intervals with a common prefix of ``min_bytes`` identify the
   repeated substrings, and the minimum document id is computed for each interval.
4. The result is joined back to every occurrence of each fragment, and the windows in later documents are removed.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    length,
    lit,
    pmod,
    xxhash64,
)

from nextread.llm.arrays import (
    MIX_MULTIPLIER_1,
    Ragged,
    as_byte_rows,
    ranges_to_mask,
    sliding_uint64_view,
    expand_counts,
    list_values,
    merge_ranges,
    mix,
    lengths_to_offsets,
    mark_run_starts,
    build_struct_lists,
)
from nextread.llm.bwt import merge, possible_strides, transform
from nextread.llm.corpus import (
    chunked_udf,
    find_exact_duplicates,
    deduplicate_by_id,
    store,
    materialize_step,
    total_bytes,
    whole_text,
    with_joined_fields,
)
from nextread.llm.repeats import find_repeated_positions
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Target bucket size, small enough for the merge to fit in the CPU cache.
BUCKET_BYTES = 120_000
SHARDS_PER_BUCKET = 3
WINDOWS_AT_ONCE = 1 << 15
# To avoid skew, anchors with more distinct fragments (e.g. bordering a very common passage) are spread across buckets.
MAX_ANCHOR_FRAGMENTS = 10_000

FRAGMENTS_SCHEMA = (
    "fragments array<struct<start: bigint, anchor: bigint, bytes: binary>>"
)
SHARD_SCHEMA = "bucket bigint, symbols binary, anchors array<bigint>, variants array<bigint>, holders array<bigint>"
STRETCH_SCHEMA = (
    "anchor bigint, variant bigint, skip int, n_windows int, first_doc_id bigint"
)
RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, *, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Adds or overwrites ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept``
    (the remaining bytes). Texts are UTF-8. Matches are computed on the original input and never cross documents. With
    ``whole_characters``, a character is removed only if all of its bytes are, so ``kept`` remains valid UTF-8.

    Null text is treated as empty. Rows are deduplicated with ``deduplicate_by_id``, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    ranges = materialize_step(
        docs.sparkSession,
        lambda: _find_repeated_ranges(texts, min_bytes),
        "repeated-ranges",
    )

    def remove_ranges(column: pa.Array, starts: pa.Array, ends: pa.Array) -> dict:
        return _remove_byte_ranges(
            as_byte_rows(column),
            list_values(starts),
            list_values(ends),
            min_bytes,
            whole_characters,
        )

    return with_joined_fields(
        docs,
        ranges,
        chunked_udf(remove_ranges, RESULT_SCHEMA)("text", "starts", "ends"),
    )


def _find_repeated_ranges(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte ranges to remove (``starts``, ``ends``) per ``doc_id``. They may overlap or overrun the text."""
    spark = texts.sparkSession
    # Only the first of a group of identical texts needs indexing. Its exact duplicates are removed in full.
    duplicates = find_exact_duplicates(texts)
    full_ranges = duplicates.select(
        "doc_id", array(lit(0)).alias("starts"), array(lit(2**31)).alias("ends")
    )
    fragments = _find_shared_fragments(texts, duplicates, min_bytes)
    first_occurrences = materialize_step(
        spark, lambda: _find_first_occurrences(fragments, min_bytes), "first-holders"
    )
    # Each fragment matches only a few rows, one per run of windows. Adaptive query execution handles hot-key skew.
    repeats = fragments.join(first_occurrences, ["anchor", "variant"]).where(
        "first_doc_id < doc_id"
    )
    start = col("start") + col("skip")
    end = start + col("n_windows") + (min_bytes - 1)
    ranges = repeats.groupBy("doc_id").agg(
        collect_list(start).alias("starts"), collect_list(end).alias("ends")
    )
    return ranges.unionByName(full_ranges)


def _find_shared_fragments(
    texts: DataFrame, duplicates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return fragments whose anchor may occur in multiple documents. ``anchor`` and ``variant`` identify ``bytes``."""

    def compute_anchors(column: pa.Array) -> Ragged:
        return _split_into_fragments(as_byte_rows(column), min_bytes)[0]

    def extract_fragments(column: pa.Array, positions: pa.Array) -> dict:
        text = as_byte_rows(column)
        positions = list_values(positions)
        anchors, starts, ends = _split_into_fragments(text, min_bytes)
        row_ids = positions.owners
        selected = anchors.offsets[row_ids] + positions.values
        starts, lengths = starts[selected], ends[selected] - starts[selected]
        fragment_ids, byte_offsets = expand_counts(lengths)
        content = Ragged(
            text.values[starts[fragment_ids] + byte_offsets],
            lengths_to_offsets(lengths),
        ).to_bytes()
        fields = {
            "start": starts - text.offsets[row_ids],
            "anchor": anchors.values[selected].view(np.int64),
        }
        return {
            "fragments": build_struct_lists(
                len(column), row_ids, **fields, bytes=content
            )
        }

    n_fragments = 2 * total_bytes(texts) // (min_bytes - _anchor_bytes(min_bytes) + 2)
    originals = texts.join(duplicates, "doc_id", "left_anti")
    positions = store(
        find_repeated_positions(
            originals, compute_anchors, n_fragments, across_documents=True
        ),
        "shared-anchors",
    )
    extracted = texts.join(positions, "doc_id").select(
        "doc_id",
        chunked_udf(extract_fragments, FRAGMENTS_SCHEMA)("text", "places").alias(
            "found"
        ),
    )
    fragments = extracted.select("doc_id", inline("found.fragments"))
    return store(fragments.withColumn("variant", xxhash64("bytes")), "fragments")


def _find_first_occurrences(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """For each distinct fragment, return the runs of consecutive windows that share a ``first_doc_id``."""
    distinct = store(_deduplicate_strings(fragments), "distinct-fragments")
    anchor_counts = distinct.groupBy("anchor").count()
    hot_anchors = store(
        anchor_counts.where(col("count") > MAX_ANCHOR_FRAGMENTS).select("anchor"),
        "crowded-anchors",
    )
    if hot_anchors.isEmpty():
        return _index_strings(distinct, min_bytes)

    # To avoid skew, index each window of a hot anchor as a separate string, using its own hash as the anchor.
    window_expr = f"substring(bytes, skip + 1, {min_bytes})"
    windows = (
        distinct.join(hot_anchors, "anchor", "left_semi")
        .selectExpr("*", f"explode(sequence(0, length(bytes) - {min_bytes})) AS skip")
        .selectExpr(
            "struct(anchor, variant, skip) AS origin",
            "doc_id",
            f"{window_expr} AS bytes",
        )
        .withColumns(
            {"anchor": xxhash64(lit(1), "bytes"), "variant": xxhash64("bytes")}
        )
    )
    window_index = _index_strings(
        store(_deduplicate_strings(windows), "distinct-windows"), min_bytes
    )
    hot_runs = windows.join(window_index, ["anchor", "variant"]).select(
        "origin.*", "n_windows", "first_doc_id"
    )
    return _index_strings(
        distinct.join(hot_anchors, "anchor", "left_anti"), min_bytes
    ).unionByName(hot_runs)


def _deduplicate_strings(strings: DataFrame) -> DataFrame:
    return strings.groupBy("anchor", "variant", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )


def _index_strings(strings: DataFrame, min_bytes: int) -> DataFrame:
    """Compute the BWT of each shard of distinct strings, then merge the shards within each bucket."""
    n_buckets = max(
        math.ceil((strings.agg(F.sum(length("bytes"))).first()[0] or 0) / BUCKET_BYTES),
        1,
    )
    bucketed = strings.withColumns(
        {
            "bucket": pmod("anchor", n_buckets),
            "shard": pmod("variant", SHARDS_PER_BUCKET),
        }
    )
    shards = bucketed.groupBy("bucket", "shard").applyInArrow(
        _transform_shard, SHARD_SCHEMA
    )
    return shards.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_bucket(bucket, min_bytes), STRETCH_SCHEMA
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    def as_list(name: str) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(shard)], shard[name].combine_chunks())

    symbols = transform(as_byte_rows(shard["bytes"].combine_chunks()))
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "anchors": as_list("anchor"),
            "variants": as_list("variant"),
            "holders": as_list("doc_id"),
        }
    )


def _merge_bucket(shards: pa.Table, min_bytes: int) -> pa.Table:
    transforms = [
        np.frombuffer(symbols.as_buffer(), np.uint8) for symbols in shards["symbols"]
    ]
    index = merge(
        transforms,
        min_bytes,
        max(possible_strides(sum(map(len, transforms)), min_bytes)),
    )
    n_windows = index.string_lengths - min_bytes + 1
    is_window = index.starts < n_windows[index.strings]
    string_ids = index.strings[is_window]
    is_interval_start = index.common[is_window] < min_bytes
    doc_ids = list_values(shards["holders"]).values
    min_doc_ids = np.minimum.reduceat(
        doc_ids[string_ids], np.flatnonzero(is_interval_start)
    )
    first_doc_ids = np.empty(len(string_ids), np.int64)
    first_doc_ids[
        lengths_to_offsets(n_windows)[string_ids] + index.starts[is_window]
    ] = min_doc_ids[np.cumsum(is_interval_start) - 1]

    window_string_ids, window_offsets = expand_counts(n_windows)
    run_starts = np.flatnonzero(mark_run_starts(window_string_ids, first_doc_ids))
    return pa.table(
        {
            "anchor": pc.list_flatten(shards["anchors"]).take(
                window_string_ids[run_starts]
            ),
            "variant": pc.list_flatten(shards["variants"]).take(
                window_string_ids[run_starts]
            ),
            "skip": window_offsets[run_starts].astype(np.int32),
            "n_windows": np.diff(run_starts, append=len(window_string_ids)).astype(
                np.int32
            ),
            "first_doc_id": first_doc_ids[run_starts],
        }
    )


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length. About half a window makes chance matches rare, yet lets many windows share one."""
    return max(min_bytes // 16, 1) * 8


def _window_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor of each complete window in ``data``."""
    anchor_bytes = _anchor_bytes(min_bytes)
    block_hashes = mix(sliding_uint64_view(data))
    hashes = block_hashes[: len(block_hashes) - anchor_bytes + 1].copy()
    for offset in range(8, anchor_bytes, 8):
        hashes *= MIX_MULTIPLIER_1
        hashes += block_hashes[offset : offset + len(hashes)]
    width = 1
    n_candidates = min_bytes - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _split_into_fragments(
    text: Ragged, min_bytes: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's fragment anchors, and the fragments' start and end offsets in ``text.values``."""
    n_candidates = min_bytes - _anchor_bytes(min_bytes) + 1
    data = np.append(text.values, np.zeros(min_bytes, np.uint8))
    chunks = (
        data[i : i + WINDOWS_AT_ONCE + min_bytes - 1]
        for i in range(0, len(text.values) + 1, WINDOWS_AT_ONCE)
    )
    anchors = np.concatenate([_window_anchors(chunk, min_bytes) for chunk in chunks])

    # A run of equal anchors ends at a text's last window. Windows that overrun the text belong to no fragment.
    window_ends = np.maximum(text.offsets[1:] - min_bytes + 1, text.offsets[:-1])
    is_boundary = mark_run_starts(anchors)
    is_boundary[text.offsets] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    row_ids = Ragged(bounds[:-1], np.searchsorted(bounds, text.offsets)).owners
    # Periodic text can repeat the same anchor indefinitely, so split long runs.
    n_parts = -(-np.diff(bounds) // n_candidates) * (bounds[:-1] < window_ends[row_ids])
    run_ids, part_ids = expand_counts(n_parts)
    starts = bounds[run_ids] + part_ids * n_candidates
    ends = np.minimum(starts + n_candidates, bounds[run_ids + 1]) + min_bytes - 1
    return (
        Ragged(mix(anchors[starts]), np.searchsorted(starts, text.offsets)),
        starts,
        ends,
    )


def _remove_byte_ranges(
    text: Ragged, starts: Ragged, ends: Ragged, min_bytes: int, whole_characters: bool
) -> dict:
    row_ids = starts.owners
    span_starts = text.offsets[row_ids] + starts.values
    span_ends = np.minimum(
        text.offsets[row_ids] + ends.values, text.offsets[row_ids + 1]
    )
    is_long = span_ends - span_starts >= min_bytes
    row_ids, span_starts, span_ends = merge_ranges(
        row_ids[is_long], span_starts[is_long], span_ends[is_long]
    )
    if whole_characters:
        is_continuation_byte = np.append((text.values & 0xC0) == 0x80, False)
        for _ in range(3):
            span_starts += is_continuation_byte[span_starts]
            span_ends -= is_continuation_byte[span_ends]
    n_removed = np.bincount(row_ids, span_ends - span_starts, len(text.lengths)).astype(
        np.int64
    )
    remaining = Ragged(
        text.values[~ranges_to_mask(len(text.values), span_starts, span_ends)],
        lengths_to_offsets(text.lengths - n_removed),
    )
    base = text.offsets[row_ids]
    return {
        "n_bytes": text.lengths,
        "n_removed": n_removed,
        "removed_spans": build_struct_lists(
            len(n_removed), row_ids, start=span_starts - base, end=span_ends - base
        ),
        "kept": remaining.to_bytes(),
    }
