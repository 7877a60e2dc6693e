"""Find and remove repeated passages by compacting the De Bruijn graph of the corpus.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last k - 1 words.

1. Drop edges that occur only once. This reduces each document to *walks* along repeated edges.
2. Mark a node as a *junction* if it is an endpoint of a walk, or if walks enter or leave it through different edges.
3. Join the junctions to the walks to split them into *unitigs*: non-branching paths, each compacted to one row.
   All copies of a path are split identically, so every repeated window lies in a unitig that is repeated in full.
4. Verify each unitig against the source text, because edges and nodes are hashes and can collide. A unitig counts as
   repeated only if exactly the same words occur at two or more positions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    monotonically_increasing_id,
    posexplode,
    sha2,
    sort_array,
    unhex,
)

from nextread.llm.arrays import (
    SPACE,
    Ragged,
    WordSpans,
    ranges_to_mask,
    expand_counts,
    list_values,
    merge_ranges,
    mix,
    lengths_to_offsets,
    mark_run_starts,
    split_on_whitespace,
    build_struct_lists,
    hash_windows,
)
from nextread.llm.corpus import (
    chunked_udf,
    deduplicate_by_id,
    store,
    materialize_step,
    texts_by_id,
    total_bytes,
    with_joined_fields,
)
from nextread.llm.repeats import find_repeated_positions
from nextread.operators.joins import join_lookup
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Rough estimate, used only to size the buckets for counting edges.
BYTES_PER_WORD = 6
# Sentinel value of the ``turn`` (transition hash) field at the first and last node of a walk.
DEAD_END = 0

PATHS_SCHEMA = "paths array<struct<start: bigint, n_words: bigint, words: string>>"
NODES_SCHEMA = "nodes array<struct<node: bigint, turn: bigint>>"
RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept string"


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a repeated window of ``window_words`` words, including repeats within a document.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal word ranges, end exclusive) and ``kept`` (the remaining
    words, joined by single spaces), replacing existing columns with those names. Words are split on ASCII whitespace
    and compared exactly. All copies of a passage are removed. Repeats are detected on the input, before any removal.

    Null text is treated as empty. Rows are deduplicated with ``deduplicate_by_id``. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)

    def find_repeated_ranges() -> DataFrame:
        ends = collect_list(col("start") + col("n_words")).alias("ends")
        return (
            find_repeated_passages(docs, window_words)
            .groupBy("doc_id")
            .agg(collect_list("start").alias("starts"), ends)
        )

    ranges = materialize_step(
        docs.sparkSession, find_repeated_ranges, "repeated-ranges"
    )
    return with_joined_fields(
        docs,
        ranges,
        chunked_udf(_remove_word_ranges, RESULT_SCHEMA)("text", "starts", "ends"),
    )


def find_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Return one row per occurrence of a repeated unitig.

    The columns are ``doc_id``, ``start`` (word offset), ``n_words``, ``passage`` (SHA-256 of the words) and
    ``n_copies``. Nulls and duplicate IDs are handled as in ``remove_repeated_passages``.
    """
    if window_words < 2:
        raise ValueError("window_words must be at least 2")
    spark = docs.sparkSession
    walks = materialize_step(
        spark, lambda: _find_repeated_walks(texts_by_id(docs), window_words), "walks"
    )
    # Deduplicate identical walks, such as exact copies of a document, before building the graph.
    walk_counts = walks.groupBy("digest", "words").agg(count("*").alias("n_walks"))
    distinct_walks = store(
        walk_counts.withColumn("walk_id", monotonically_increasing_id()),
        "distinct-walks",
    )
    unitigs = materialize_step(
        spark, lambda: _compact_to_unitigs(distinct_walks, window_words), "unitigs"
    )
    copy_counts = (
        unitigs.groupBy("passage")
        .agg(F.sum("n_walks").alias("n_copies"))
        .where("n_copies > 1")
    )
    repeated_unitigs = join_lookup(unitigs, copy_counts, "passage", "inner")
    return walks.join(repeated_unitigs, "digest").selectExpr(
        "doc_id", "start + skip AS start", "n_words", "passage", "n_copies"
    )


def _find_repeated_walks(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the maximal runs of candidate repeated edges as ``doc_id``, ``start``, ``words`` and ``digest``."""

    def hash_edges(column: pa.Array) -> Ragged:
        return hash_windows(split_on_whitespace(column).hashes(), window_words)

    def extract_walks(column: pa.Array, positions: pa.Array) -> dict:
        positions = list_values(positions)
        row_ids = positions.owners
        is_start = mark_run_starts(row_ids, positions.values - np.arange(len(row_ids)))
        return _ranges_to_paths(
            split_on_whitespace(column),
            row_ids[is_start],
            positions.values[is_start],
            positions.values[np.roll(is_start, -1)] + window_words,
        )

    positions = store(
        find_repeated_positions(
            texts, hash_edges, total_bytes(texts) // BYTES_PER_WORD
        ),
        "repeated-edges",
    )
    walks_by_doc = texts.join(positions, "doc_id").select(
        "doc_id",
        chunked_udf(extract_walks, PATHS_SCHEMA)("text", "places").alias("found"),
    )
    walks = walks_by_doc.select("doc_id", inline("found.paths"))
    return walks.select(
        "doc_id", "start", "words", unhex(sha2("words", 256)).alias("digest")
    )


def _compact_to_unitigs(walks: DataFrame, window_words: int) -> DataFrame:
    """Split distinct walks into unitigs at junctions. ``skip`` is a unitig's word offset in the walk ``digest``."""

    def extract_nodes(column: pa.Array) -> dict:
        word_hashes = split_on_whitespace(column).hashes()
        nodes = hash_windows(word_hashes, window_words - 1)
        row_ids, step = expand_counts(nodes.lengths)
        first_word = word_hashes.offsets[row_ids] + step
        transitions = mix(word_hashes.values[first_word - 1]) + word_hashes.values.take(
            first_word + window_words - 1, mode="clip"
        )
        transitions[nodes.offsets[:-1]] = transitions[nodes.offsets[1:] - 1] = DEAD_END
        return {
            "nodes": build_struct_lists(
                len(column),
                row_ids,
                node=nodes.values.view(np.int64),
                turn=transitions.view(np.int64),
            )
        }

    def split_walks(column: pa.Array, splits: pa.Array) -> dict:
        splits = list_values(splits)
        row_ids = splits.owners
        start_indices = np.flatnonzero(row_ids[:-1] == row_ids[1:])
        return _ranges_to_paths(
            split_on_whitespace(column),
            row_ids[start_indices],
            splits.values[start_indices],
            splits.values[start_indices + 1] + window_words - 1,
        )

    visits = (
        walks.select(
            "walk_id", chunked_udf(extract_nodes, NODES_SCHEMA)("words").alias("found")
        )
        .select("walk_id", posexplode("found.nodes").alias("step", "visit"))
        .select("walk_id", "step", "visit.*")
    )
    transition_bounds = visits.groupBy("node").agg(
        F.min("turn").alias("least"), F.max("turn").alias("greatest")
    )
    junctions = store(
        transition_bounds.where(f"least != greatest OR least = {DEAD_END}").select(
            "node"
        ),
        "junctions",
    )
    junction_visits = visits.join(junctions, "node", "left_semi")
    splits = junction_visits.groupBy("walk_id").agg(
        sort_array(collect_list("step")).alias("cuts")
    )
    return (
        walks.join(splits, "walk_id")
        .select(
            "digest",
            "n_walks",
            chunked_udf(split_walks, PATHS_SCHEMA)("words", "cuts").alias("found"),
        )
        .select("digest", "n_walks", inline("found.paths"))
        .selectExpr(
            "digest",
            "n_walks",
            "start AS skip",
            "n_words",
            "unhex(sha2(words, 256)) AS passage",
        )
    )


def _join_words(words: WordSpans, keep_mask: np.ndarray) -> Ragged:
    """Return one row per word: its bytes plus a trailing space if selected by ``keep_mask``, otherwise empty."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask] + 1
    joined = words.text.values[ranges_to_mask(len(words.text.values), starts, ends)]
    joined[np.cumsum(ends - starts) - 1] = SPACE
    return Ragged(
        joined, lengths_to_offsets((words.ends + 1 - words.starts) * keep_mask)
    )


def _ranges_to_paths(
    words: WordSpans, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Convert word ranges, with offsets relative to each text, to path structs."""
    joined = _join_words(words, np.ones(len(words.starts), bool))
    text_bytes = joined.values.tobytes()
    row_offsets = words.offsets[row_ids]
    byte_ranges = zip(
        joined.offsets[row_offsets + starts].tolist(),
        joined.offsets[row_offsets + ends].tolist(),
        strict=True,
    )
    paths = pa.array(
        [text_bytes[start : end - 1] for start, end in byte_ranges], pa.binary()
    ).view(pa.string())
    starts = starts.astype(np.int64)
    n_texts = len(words.offsets) - 1
    return {
        "paths": build_struct_lists(
            n_texts, row_ids, start=starts, n_words=ends - starts, words=paths
        )
    }


def _remove_word_ranges(column: pa.Array, starts: pa.Array, ends: pa.Array) -> dict:
    words = split_on_whitespace(column)
    starts = list_values(starts)
    ends = list_values(ends)
    row_offsets = words.offsets[starts.owners]
    row_ids, span_starts, span_ends = merge_ranges(
        starts.owners, row_offsets + starts.values, row_offsets + ends.values
    )
    joined = _join_words(
        words, ~ranges_to_mask(len(words.starts), span_starts, span_ends)
    )
    remaining = Ragged(joined.values, joined.offsets[words.offsets])
    has_words = remaining.lengths > 0
    remaining = Ragged(
        np.delete(remaining.values, remaining.offsets[1:][has_words] - 1),
        lengths_to_offsets(remaining.lengths - has_words),
    )
    row_offsets = words.offsets[row_ids]
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(row_ids, span_ends - span_starts, len(column)).astype(
            np.int64
        ),
        "removed_spans": build_struct_lists(
            len(column),
            row_ids,
            start=span_starts - row_offsets,
            end=span_ends - row_offsets,
        ),
        "kept": remaining.to_bytes(pa.string()),
    }
