"""Text quality filtering based on compression ratio.

The compression ratio of prose depends mostly on length and language, so an accepted range (band) is fitted on the
corpus for each combination. Text below its band is repetitive, and text above it is noise, such as encoded data. Ratios
are computed per document and per chunk, so that good text cannot mask a long span of either kind. Shorter spans, up to
two chunks by default, are allowed as long as both kinds together make up no more than 30% of the chunks.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    explode,
    forall,
    from_json,
    greatest,
    inline,
    least,
    length,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from nextread.llm.arrays import (
    Ragged,
    as_byte_rows,
    expand_counts,
    factorize,
    lengths_to_offsets,
    split_on_whitespace,
)
from nextread.llm.corpus import chunked_udf, whole_text, with_fields
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOL_BYTES = b"#*$%&|<>"
REPEAT_WINDOW = 3
LINE_BREAK = 0x0A
METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, dup_line_bytes bigint, "
    "n_repeat_words bigint, n_bytes bigint, ratio double, chunk_ratios array<double>"
)
# Band i covers texts of 2**i up to 2**(i + 1) bytes. No text reaches the last band, so it is reserved for chunks.
CHUNK_BAND = 31
RATIO_DIGITS = 3
# This weight is split across a text's chunks, so that one huge text cannot dominate the chunk band.
TEXT_WEIGHT = 1 << 20
# Minimum interquartile range (IQR), relative to Q1. It is also floored at 1 / sqrt(bytes), a ratio's sampling noise.
MIN_SPREAD = 0.02

# Band limits by language, as multiples of the expected ratio. The None key is the fallback for all other languages.
Bands = dict[str | None, list[tuple[float, float]]]


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. Ratios are normalized by the expected ratio for n bytes, ``long_ratio + overhead / sqrt(n)``.

    A band extends ``low_fence`` IQRs below its lower quartile and ``high_fence`` IQRs above its upper quartile, where
    links and numbers in good text need a wider margin. The chunk band uses ``chunk_fence`` on both sides. Fitting a
    band requires ``min_band_texts`` texts. A corpus too small to fit any band falls back to ``low`` and ``high``, which
    suit alphabetic scripts at Zstandard level 3 and reject only extreme outliers.

    A chunk on either side of its band is an outlier. A text may have up to ``max_odd_chunk_run`` consecutive outliers
    and an outlier fraction of up to ``max_odd_chunk_share``. Because one key or address can span most chunks of a short
    text, the fraction limit is waived for at most ``max_odd_chunk_run`` outliers, all between ``low`` and ``high``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    long_ratio: float = 0.37
    overhead: float = 5.5
    low: float = 0.5
    high: float = 1.35
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3
    low_fence: float = 1.5
    high_fence: float = 3.0
    chunk_fence: float = 3.0
    min_band_texts: int = 20
    max_odd_chunk_run: int = 2

    def usual_ratio(self, n_bytes: Column) -> Column:
        return self.long_ratio + try_divide(lit(self.overhead), sqrt(n_bytes))


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply ``with_quality_metrics`` and ``with_filter_decision``, using bands fitted on these documents.

    This computes the metrics twice. Call the steps separately to compute them once, or to evaluate a batch against
    bands fitted on a corpus.
    """
    metrics_df = with_quality_metrics(docs, rules)
    return with_filter_decision(metrics_df, fit_bands(metrics_df, rules), rules)


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add per-document quality metrics, so that downstream steps do not need the text.

    - ``n_words``, split on ASCII whitespace; ``word_chars``, their code point count; ``n_symbols`` of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that repeat an earlier line; ``dup_line_bytes``, their size with line breaks.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated words.
    - ``n_bytes``; ``ratio``, compressed size divided by ``n_bytes``; ``chunk_ratios``, the ratio of each chunk. The
      last chunk overlaps the previous one to stay full-size, and a text shorter than one chunk has no chunks.
    - ``text_hash``: identical for exact duplicates.

    Rows are not deduplicated, and existing columns with the same names are overwritten. Null text is treated as empty
    and has a null ratio.
    """
    level = rules.level
    chunk_bytes = rules.chunk_bytes

    def compute_metrics(column: pa.Array) -> dict:
        return _count_words_and_lines(column) | _compute_compression_ratios(
            as_byte_rows(column), level, chunk_bytes
        )

    metrics_df = with_fields(
        docs, chunked_udf(compute_metrics, METRICS_SCHEMA)(whole_text())
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics_df.withColumns(
        {"base_failed": is_short | is_repetitive, "text_hash": xxhash64(whole_text())}
    )


def fit_bands(metrics_df: DataFrame, rules: QualityRules = QualityRules()) -> Bands:
    """Fit ratio limits per ``lang`` and length band, excluding ``base_failed`` texts.

    Exact duplicates count once, and low-quality text must make up under a quarter of a band to be detected. A length
    band with too few texts uses the nearest fitted band, widened according to the distance. Texts with no ``lang``, or
    in a language too rare to fit any band, fall back to the bands fitted across all languages.
    """
    quartiles = _compute_quartiles(metrics_df, rules)
    fallback = _compute_limits(
        quartiles.pop(None, {}), [(rules.low, rules.high)] * (CHUNK_BAND + 1), rules
    )
    return {None: fallback} | {
        lang: _compute_limits(by_band, fallback, rules)
        for lang, by_band in quartiles.items()
    }


def with_filter_decision(
    metrics_df: DataFrame, bands: Bands, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``reason``, the first rule each document fails, and ``kept``, true if it passes all rules.

    Existing columns with these names are overwritten. Null text is ``too_short``. Band limits are inclusive.
    """
    low, high = _lookup_limits(
        bands, _language(metrics_df), _length_band(), rules.usual_ratio(col("n_bytes"))
    )
    # Duplicate lines compress to almost nothing. Discount them as far as the repeated-word rule already allowed them.
    dup_allowance = least(
        try_divide("dup_line_bytes", "n_bytes"), try_divide("n_repeat_words", "n_words")
    )
    reason = (
        when(col("n_words") < rules.min_words, "too_short")
        .when(col("base_failed"), "repeated_words")
        .when(col("ratio") < low * (1 - dup_allowance), "repetitive")
        .when(col("ratio") > high, "incompressible")
        .otherwise(_chunk_rejection_reason(bands, _language(metrics_df), rules))
    )
    return metrics_df.withColumn("reason", reason).withColumn(
        "kept", col("reason").isNull()
    )


def _chunk_rejection_reason(
    bands: Bands, language: Column, rules: QualityRules
) -> Column:
    """Return the majority outlier type if a text has too many consecutive or total outlier chunks, otherwise null."""
    expected = rules.usual_ratio(lit(rules.chunk_bytes))
    low, high = _lookup_limits(bands, language, CHUNK_BAND, expected)
    outlier_flags = transform(
        "chunk_ratios", lambda ratio: when(ratio.between(low, high), ".").otherwise("x")
    )
    has_long_run = array_join(outlier_flags, "").contains(
        "x" * (rules.max_odd_chunk_run + 1)
    )
    outliers = F.filter("chunk_ratios", lambda ratio: ~ratio.between(low, high))
    in_default_band = forall(
        outliers,
        lambda ratio: ratio.between(expected * rules.low, expected * rules.high),
    )
    is_exempt = in_default_band & (size(outliers) <= rules.max_odd_chunk_run)
    exceeds_share = size(outliers) > rules.max_odd_chunk_share * size("chunk_ratios")
    is_mostly_low = 2 * size(F.filter(outliers, lambda ratio: ratio < low)) >= size(
        outliers
    )
    reason = when(is_mostly_low, "repetitive_chunks").otherwise("incompressible_chunks")
    return when(has_long_run | (exceeds_share & ~is_exempt), reason)


def _language(metrics_df: DataFrame) -> Column:
    return (col("lang") if "lang" in metrics_df.columns else lit(None)).cast("string")


def _length_band() -> Column:
    return length(F.bin("n_bytes")) - 1


def _compute_quartiles(
    metrics_df: DataFrame, rules: QualityRules
) -> dict[str | None, dict[int, list[float]]]:
    """Compute Q1 and Q3 for each band with enough texts, keyed by language, with None for all languages combined."""
    texts = metrics_df.where("NOT base_failed").withColumn(
        "lang", _language(metrics_df)
    )
    texts = texts.select(
        "lang", "text_hash", "n_bytes", "ratio", "chunk_ratios"
    ).distinct()

    def to_sample(
        band: Column, ratio: Column, n_bytes: Column, weight: Column
    ) -> Column:
        normalized_ratio = F.round(ratio / rules.usual_ratio(n_bytes), RATIO_DIGITS)
        return struct(
            band.alias("band"),
            normalized_ratio.alias("multiple"),
            weight.cast("bigint").alias("weight"),
        )

    text_sample = to_sample(
        _length_band(), col("ratio"), col("n_bytes"), lit(TEXT_WEIGHT)
    )
    chunk_weight = ceil(TEXT_WEIGHT / greatest(size("chunk_ratios"), lit(1)))
    chunks = transform(
        "chunk_ratios",
        lambda x: to_sample(lit(CHUNK_BAND), x, lit(rules.chunk_bytes), chunk_weight),
    )
    quartiles_df = (
        texts.select("lang", inline(array_append(chunks, text_sample)))
        .groupBy("lang", "band", "multiple")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("lang", explode(array_distinct(array("lang", lit(None)))))
        .groupBy("lang", "band")
        .agg(
            percentile("multiple", [0.25, 0.75], col("weight")).alias("quartiles"),
            F.sum("weight").alias("total"),
        )
        .where(col("total") >= rules.min_band_texts * TEXT_WEIGHT)
    )
    quartiles = {}
    for row in quartiles_df.collect():
        quartiles.setdefault(row.lang, {})[row.band] = row.quartiles
    return quartiles


def _compute_limits(
    quartiles: dict[int, list[float]],
    fallback: list[tuple[float, float]],
    rules: QualityRules,
) -> list[tuple[float, float]]:
    def compute_fences(
        band: int, n_bytes: int, low_factor: float, high_factor: float
    ) -> tuple[float, float]:
        q1, q3 = quartiles[band]
        iqr = max(q3 - q1, q1 * MIN_SPREAD, q1 / math.sqrt(n_bytes))
        return q1 - low_factor * iqr, q3 + high_factor * iqr

    limits = list(fallback)
    if fitted_bands := sorted(quartiles.keys() - {CHUNK_BAND}):
        for band in range(CHUNK_BAND):
            distance, nearest = min(
                (abs(other - band), other) for other in fitted_bands
            )
            scale = math.sqrt(1 + distance)
            limits[band] = compute_fences(
                nearest, 2**band, rules.low_fence * scale, rules.high_fence * scale
            )
    if CHUNK_BAND in quartiles:
        limits[CHUNK_BAND] = compute_fences(
            CHUNK_BAND, rules.chunk_bytes, rules.chunk_fence, rules.chunk_fence
        )
    return limits


def _lookup_limits(
    bands: Bands, language: Column, band: Column | int, expected_ratio: Column
) -> tuple[Column, Column]:
    by_lang = {lang: limits for lang, limits in bands.items() if lang is not None}
    matched = try_element_at(
        from_json(lit(json.dumps(by_lang)), "map<string, array<array<double>>>"),
        language,
    )
    limits = coalesce(
        matched, from_json(lit(json.dumps(bands[None])), "array<array<double>>")
    )[band]
    return expected_ratio * limits[0], expected_ratio * limits[1]


def _compute_compression_ratios(text: Ragged, level: int, chunk_bytes: int) -> dict:
    compressor = zstandard.ZstdCompressor(level=level)
    data = memoryview(text.values)

    def zstd_sizes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        bounds = zip(starts.tolist(), ends.tolist(), strict=True)
        return np.array(
            [len(compressor.compress(data[start:end])) for start, end in bounds],
            np.float64,
        )

    lengths = text.lengths
    n_chunks = -(-lengths // chunk_bytes) * (lengths >= chunk_bytes)
    row_idx, chunk_idx = expand_counts(n_chunks)
    starts = text.offsets[row_idx] + np.minimum(
        chunk_idx * chunk_bytes, lengths[row_idx] - chunk_bytes
    )
    return {
        "n_bytes": lengths,
        "ratio": pa.array(
            zstd_sizes(text.offsets[:-1], text.offsets[1:]) / np.maximum(lengths, 1),
            mask=lengths == 0,
        ),
        "chunk_ratios": Ragged(
            zstd_sizes(starts, starts + chunk_bytes) / chunk_bytes,
            lengths_to_offsets(n_chunks),
        ).to_lists(),
    }


def _count_words_and_lines(column: pa.Array) -> dict:
    words = split_on_whitespace(column)
    text, n_texts = words.text, len(column)
    is_symbol = np.isin(np.arange(256), list(SYMBOL_BYTES))
    symbol_positions = np.flatnonzero(is_symbol.take(text.values))
    n_spaces = (
        text.lengths - 1 - Ragged(words.ends - words.starts, words.offsets).sums()
    )

    line_bounds = np.append(0, np.flatnonzero(text.values == LINE_BREAK) + 1)
    nonblank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_bounds)))
    line_row_idx = np.searchsorted(text.offsets, line_bounds[nonblank_idx], "right") - 1
    line_ids, _ = factorize(
        Ragged(text.values, line_bounds).to_bytes().take(nonblank_idx)
    )
    _, first_seen = np.unique(line_ids * n_texts + line_row_idx, return_index=True)
    n_dup_lines = np.bincount(np.delete(line_row_idx, first_seen), minlength=n_texts)
    dup_line_sizes = Ragged(
        np.delete(np.diff(line_bounds)[nonblank_idx], first_seen),
        lengths_to_offsets(n_dup_lines),
    )

    # Assign collision-free n-gram ids by starting from the row index and factorizing in one word at a time.
    word_bounds = np.append(0, np.column_stack([words.starts, words.ends]).ravel())
    word_bytes = (
        Ragged(text.values, word_bounds)
        .to_bytes()
        .take(np.arange(1, len(word_bounds) - 1, 2))
    )
    word_ids, vocabulary = factorize(word_bytes)
    ngram_ids, positions = expand_counts(
        np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    )
    ngram_starts = words.offsets[ngram_ids] + positions
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = factorize(
            ngram_ids * len(vocabulary) + word_ids[ngram_starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_ids = ngram_ids[is_repeated]
        ngram_starts = ngram_starts[is_repeated]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[ngram_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    return {
        "n_words": np.diff(words.offsets),
        "word_chars": pc.utf8_length(column).to_numpy() - n_spaces,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, text.offsets)),
        "n_dup_lines": n_dup_lines,
        "dup_line_bytes": dup_line_sizes.sums(),
        "n_repeat_words": Ragged(in_repeated_ngram, words.offsets).sums(),
    }
