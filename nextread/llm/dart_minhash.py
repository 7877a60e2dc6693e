"""Near-duplicate detection using DartMinHash (Christiani, 2020) on count-weighted word shingles.

Each shingle's hash seeds a set of pseudorandom points ("darts") in the (weight, rank) plane. A dart hits a document if
its weight is below the document's weight for that shingle. Each dart is hashed to one signature slot, which keeps the
lowest-ranked hit. The probability that two documents match in a slot then equals their weighted Jaccard similarity.
Because only the lowest-ranked darts are generated, a signature of length k costs O(k log k + shingles) instead of
O(k * shingles).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from nextread.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    count_values_per_row,
    expand_counts,
    mix,
    lengths_to_offsets,
    split_on_whitespace,
    multisets_to_sets,
    hash_windows,
)
from nextread.llm.corpus import (
    chunked_udf,
    find_exact_duplicates,
    deduplicate_by_id,
    store,
    materialize_step,
    texts_by_id,
)
from nextread.llm.linking import (
    prune_unmatchable_sets,
    assign_group_ids,
    filter_shared_buckets,
    find_similar_groups,
)
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Inverse CDF sampling: a unit-area cell's Poisson(1) dart count is the number of thresholds below its 32-bit hash.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2.0**32
).astype(np.uint64)
HALF_WORD_BITS = np.uint64(32)
SETS_PER_BATCH = 128


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_width: int = 6,
) -> DataFrame:
    """Return each document's ``doc_id``, ``group_id`` (the smallest id in its group) and ``is_kept`` (the two match).

    Documents are linked if the weighted Jaccard similarity of their shingle counts is at least ``threshold``. Text is
    lowercased and split on whitespace. Documents whose signatures match in an entire LSH band become candidates and
    are verified exactly, so there are no false positives. With the defaults, the false negative rate is 1 in 17,000 at
    similarity 0.8 and 1 in 3 million at 0.85.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null text is treated as empty, and a text
    with no words is grouped only with its exact duplicates. Input is deduplicated with ``deduplicate_by_id`` and other
    columns are ignored. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = texts_by_id(docs)
    duplicates = find_exact_duplicates(texts)

    def hash_shingles(column: pa.Array) -> Ragged:
        return hash_windows(
            split_on_whitespace(pc.utf8_lower(column)).hashes(),
            shingle_words,
            keep_short=True,
        )

    def compute_band_keys(column: pa.Array) -> dict:
        elements, counts = count_values_per_row(hash_shingles(column))
        bands = compute_dart_signatures(elements, counts, n_bands * band_width).reshape(
            -1, n_bands, band_width
        )
        has_words = elements.lengths > 0
        return {
            "buckets": Ragged(
                mix(bands[has_words].sum(axis=2).ravel()),
                lengths_to_offsets(has_words * n_bands),
            ).to_lists()
        }

    def extract_features(column: pa.Array) -> dict:
        return {"features": multisets_to_sets(hash_shingles(column)).to_lists()}

    def find_candidates() -> DataFrame:
        band_keys = texts.select(
            "doc_id",
            chunked_udf(compute_band_keys, "buckets array<bigint>")(
                "text"
            ).buckets.alias("buckets"),
        )
        originals = store(band_keys.join(duplicates, "doc_id", "left_anti"), "bands")
        return filter_shared_buckets(
            originals.select(explode("buckets").alias("bucket"), "doc_id")
        )

    def find_groups() -> DataFrame:
        candidates = materialize_step(docs.sparkSession, find_candidates, "candidates")
        features = chunked_udf(extract_features, "features array<bigint>")(
            "text"
        ).features.alias("features")
        sets = store(
            texts.join(candidates, "doc_id", "left_semi").select("doc_id", features),
            "shingles",
        )
        return find_similar_groups(
            candidates,
            store(prune_unmatchable_sets(sets, threshold), "contenders"),
            threshold,
        )

    groups = materialize_step(docs.sparkSession, find_groups, "groups")
    return assign_group_ids(texts, duplicates, groups).withColumn(
        "is_kept", col("doc_id") == col("group_id")
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicate_groups(docs, **settings)
        .where("NOT is_kept")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


def compute_dart_signatures(
    elements: Ragged, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` dart ids per row of positively weighted 64-bit elements; zeros for empty rows."""
    lengths = elements.lengths
    total_weights = Ragged(weights, elements.offsets).sums()
    signatures = np.zeros((len(lengths), size), np.uint64)
    pending = np.flatnonzero(lengths)
    # This many darts are expected to fill every slot. Rows with empty slots are retried with twice as many.
    n_darts = size * (math.log(size) + 2)
    while len(pending):
        for batch_start in range(0, len(pending), SETS_PER_BATCH):
            rows = pending[batch_start : batch_start + SETS_PER_BATCH]
            row_idx, positions = expand_counts(lengths[rows])
            element_idx = elements.offsets[rows][row_idx] + positions
            max_ranks = (n_darts / total_weights[rows])[row_idx]
            hit_idx, dart_ids, ranks = _throw_darts(
                elements.values[element_idx], weights[element_idx], max_ranks
            )
            slots = row_idx[hit_idx] * size + (
                (dart_ids >> HALF_WORD_BITS) * np.uint64(size) >> HALF_WORD_BITS
            ).view(np.int64)
            min_ranks = np.full(len(rows) * size, np.inf)
            np.minimum.at(min_ranks, slots, ranks)
            is_min_rank = ranks == min_ranks[slots]
            batch_signatures = np.zeros(len(min_ranks), np.uint64)
            batch_signatures[slots[is_min_rank]] = dart_ids[is_min_rank] | np.uint64(1)
            signatures[rows] = batch_signatures.reshape(-1, size)
        pending = pending[(signatures[pending] == 0).any(axis=1)]
        n_darts *= 2
    return signatures


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, id and rank of every dart below its element's weight and maximum rank.

    Region r of an element covers weights from 2^r - 1 to 2^(r+1) - 1 and is partitioned by rank into unit-area cells.
    """
    element_idx, region = expand_counts(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    widths = (1 << region).astype(np.float64)
    region_seeds = mix(elements[element_idx] + region.view(np.uint64))
    region_idx, cell = expand_counts(
        np.ceil(max_ranks[element_idx] * widths).astype(np.int64)
    )
    cell_seeds = mix(region_seeds[region_idx] + cell.view(np.uint64) * GOLDEN_GAMMA)
    cell_idx, dart = expand_counts(
        np.searchsorted(POISSON_CDF_THRESHOLDS, cell_seeds >> HALF_WORD_BITS)
    )
    draws = mix(cell_seeds[cell_idx] + dart.view(np.uint64) * GOLDEN_GAMMA)
    region_idx = region_idx[cell_idx]
    element_idx = element_idx[region_idx]
    widths = widths[region_idx]
    ranks = (
        cell[cell_idx] + (draws >> HALF_WORD_BITS).view(np.int64) * 2.0**-32
    ) / widths
    dart_weights = widths * (1 + draws.astype(np.uint32) * 2.0**-32) - 1
    is_hit = (dart_weights < weights[element_idx]) & (ranks < max_ranks[element_idx])
    return element_idx[is_hit], mix(draws[is_hit]), ranks[is_hit]
