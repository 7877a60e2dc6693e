"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose but rare in menus, lists and advertisements. A *spot signature* consists of a stopword
(the anchor) and the chain of content words that follows it. A fingerprint is the multiset of a text's signatures.
Fingerprints are compared by Jaccard similarity.

Three filters avoid an all-pairs comparison without introducing false negatives:

- Overlap pruning: a document with too many unique signatures cannot match any other.
- Length filtering: matches have similar lengths, so only the same or adjacent length partitions are compared.
- Prefix filtering: matching fingerprints share one of their rarest signatures, so only those enter the inverted index.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nextread.llm.arrays import (
    Ragged,
    as_byte_rows,
    iter_chunks,
    expand_counts,
    mix,
    factorize,
    lengths_to_offsets,
    split_on_whitespace,
    multisets_to_sets,
)
from nextread.llm.corpus import (
    chunked_udf,
    find_exact_duplicates,
    store,
    materialize_step,
    texts_by_id,
    whole_text,
)
from nextread.llm.linking import (
    TOLERANCE,
    prune_unmatchable_sets,
    assign_group_ids,
    filter_shared_buckets,
    find_similar_groups,
)
from nextread.operators.joins import join_lookup
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task flushes its partial word counts once it has buffered more than this many.
MAX_WORDS_IN_MEMORY = 1_000_000
COUNT_CHUNK_SIZE = 1 << 21
HASH_CHUNK_SIZE = 1 << 17
# Translation table that maps non-alphanumeric ASCII bytes to spaces.
NON_ALNUM_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor.

    A chain takes every ``distance``-th content word until it has ``chain_length`` words or the text ends.

    The first word of a text is always an anchor. In non-prose text, where the stopword count is below ``min_anchors``
    or the stopword fraction is below ``min_anchor_share``, every word is an anchor so the text still has a fingerprint.
    """

    anchors: tuple[str, ...]
    chain_length: int = 3
    distance: int = 1
    min_anchors: int = 4
    min_anchor_share: float = 0.05

    @cached_property
    def _anchor_hashes(self) -> pa.Array:
        return pa.array(
            split_on_whitespace(_normalize_texts(pa.array(self.anchors, pa.string())))
            .hashes()
            .values
        )

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted signature hashes. Each occurrence of a repeated signature gets a distinct hash."""
        words = split_on_whitespace(_normalize_texts(texts)).hashes()
        doc_idx, n_words = words.owners, words.lengths
        is_common = pc.is_in(words.values, self._anchor_hashes).to_numpy(
            zero_copy_only=False
        )
        n_common = Ragged(is_common, words.offsets).sums()
        is_prose = (
            n_common >= np.maximum(self.min_anchors, self.min_anchor_share * n_words)
        ) & (n_common < n_words)
        is_anchor = is_common | ~is_prose[doc_idx]
        is_content = ~is_common | ~is_prose[doc_idx]
        is_anchor[words.offsets[:-1][n_words > 0]] = True

        anchor_idx = np.flatnonzero(is_anchor)
        content_hashes = words.values[is_content]
        content_offsets = lengths_to_offsets(is_content)
        chain_starts = content_offsets[anchor_idx + 1]
        text_ends = content_offsets[words.offsets[1:]][doc_idx[anchor_idx]]
        hashes = words.values[anchor_idx]
        for step in range(1, self.chain_length + 1):
            content_idx = chain_starts + step * self.distance - 1
            hashes = mix(hashes) + content_hashes.take(content_idx, mode="clip") * (
                content_idx < text_ends
            )
        return multisets_to_sets(
            Ragged(mix(hashes), np.searchsorted(anchor_idx, words.offsets))
        )


def common_words(docs: DataFrame, n_words: int = 40) -> tuple[str, ...]:
    """Return the most frequent lowercased words in the corpus, for use as anchors. Ties are broken by sort order."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return pa.table(
            {"word": totals["values"], "n": totals["counts_sum"]}
        ).to_batches()

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"], COUNT_CHUNK_SIZE)
        ):
            buffer.append(
                pa.Table.from_struct_array(
                    pc.ascii_split_whitespace(_normalize_texts(texts))
                    .flatten()
                    .value_counts()
                )
            )
            if sum(map(len, buffer)) > MAX_WORDS_IN_MEMORY:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = docs.select(whole_text().alias("text")).mapInArrow(
        count_words, "word string, n bigint"
    )
    totals = (
        partial_counts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))
    )
    top_words = totals.orderBy(desc("n"), "word").limit(n_words)
    return tuple(sorted(row.word for row in store(top_words, "common-words").collect()))


def fingerprint(extractor: SpotSigs, column: str = "text") -> Column:
    """Compute the fingerprint of a text column as a sorted array of 64-bit hashes.

    Case and punctuation are ignored. Null text or text with no alphanumeric characters gives an empty array, not null.
    """
    return fingerprints(extractor, column)[column]


def fingerprints(extractor: SpotSigs, *columns: str) -> Column:
    """Return a struct with the ``fingerprint`` of each text column. Duplicate texts in a chunk are processed once."""

    def compute_fingerprints(*texts: pa.Array) -> dict:
        codes, unique_texts = factorize(pa.concat_arrays(texts))
        signatures = extractor.signatures(unique_texts).to_lists()
        return dict(
            zip(
                columns,
                map(signatures.take, np.split(codes, len(columns))),
                strict=True,
            )
        )

    schema = ", ".join(f"`{name}` array<bigint>" for name in columns)
    return chunked_udf(compute_fingerprints, schema, HASH_CHUNK_SIZE)(
        *map(whole_text, columns)
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    If their lengths alone rule out reaching ``threshold``, skip the intersection and return 0.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    n_shared = F.size(array_intersect(left, right))
    is_pruned = min_size < (threshold - TOLERANCE) * max_size
    return (
        when(max_size == 0, 1.0)
        .when(is_pruned, 0.0)
        .otherwise(n_shared / (min_size + max_size - n_shared))
    )


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """Return the length partition. Pairs whose similarity reaches ``threshold`` are at most one partition apart."""
    return floor(log(n_signatures) / (-math.log(threshold) + 1e-6))


def find_matching_groups(
    docs: DataFrame, extractor: SpotSigs, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id`` and ``group_id``, the smallest ID in its connected component.

    Documents are connected if their similarity is at least ``threshold``. A text with an empty fingerprint is grouped
    only with exact duplicates, treating null text as empty. Rows are deduplicated as in ``deduplicate_by_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = texts_by_id(docs)
    duplicates = find_exact_duplicates(texts)

    def find_candidate_sets() -> DataFrame:
        sets = texts.select("doc_id", fingerprint(extractor).alias("features")).join(
            duplicates, "doc_id", "left_anti"
        )
        return prune_unmatchable_sets(store(sets, "fingerprints"), threshold)

    def find_groups() -> DataFrame:
        sets = materialize_step(spark, find_candidate_sets, "contenders")
        index = store(_build_pruned_index(sets, threshold), "signature-index")
        return find_similar_groups(
            store(filter_shared_buckets(index), "candidates"), sets, threshold
        )

    return assign_group_ids(
        texts, duplicates, materialize_step(spark, find_groups, "groups")
    )


def _build_pruned_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Emit a ``bucket`` for each of a document's rarest signatures, in its own length partition and the next."""
    postings = sets.select("doc_id", explode("features").alias("signature"))
    frequencies = postings.groupBy("signature").agg(count("*").alias("frequency"))
    rarest_first = sort_array(collect_list(struct("frequency", "signature"))).alias(
        "entries"
    )
    ordered = (
        join_lookup(postings, frequencies, "signature", "inner")
        .groupBy("doc_id")
        .agg(rarest_first)
    )
    size = F.size("entries")
    prefix_length = size - ceil((threshold - TOLERANCE) * size).cast("int") + 1
    partition = length_partition(size, threshold)
    return (
        ordered.select(
            "doc_id",
            partition.alias("partition"),
            inline(F.slice("entries", 1, prefix_length)),
        )
        .where("frequency > 1")
        .selectExpr(
            "doc_id",
            "signature",
            "explode(array(partition, partition + 1)) AS partition",
        )
        .select(xxhash64("signature", "partition").alias("bucket"), "doc_id")
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-alphanumeric characters with spaces."""
    lowercased, offsets = as_byte_rows(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(lowercased).translate(NON_ALNUM_TO_SPACE), np.uint8)
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    char_idx, byte_offsets = expand_counts(sizes)
    multibyte_idx = starts[char_idx] + byte_offsets
    codes, unique_chars = factorize(
        Ragged(data[multibyte_idx], lengths_to_offsets(sizes)).to_bytes(pa.string())
    )
    is_separator = np.array(
        [not char.isalnum() for char in unique_chars.to_pylist()], bool
    )
    data[multibyte_idx[is_separator[codes[char_idx]]]] = NON_ALNUM_TO_SPACE[0]
    return Ragged(data, offsets).to_bytes(pa.string())
