"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Text is normalised to lowercase letters, with a single space between words. The predicted language is the one whose
model has the lowest cross-entropy, in bits per character. The prediction is rejected if that cross-entropy exceeds the
language's threshold, which is calibrated on held-out labelled texts.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from nextread.llm.arrays import (
    SPACE,
    Ragged,
    iter_chunks,
    normalize_characters,
    mix,
    factorize,
    lengths_to_offsets,
    padded,
)
from nextread.llm.corpus import chunked_udf, store, whole_text, with_fields
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import with_sequence
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import current_scope, scratch_scope

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# One fold of the labelled texts is held out for calibration, except for languages with too few texts.
CALIBRATION_FOLDS = 5
MIN_TEXTS_FOR_HOLDOUT = 10
STEPS_PER_BIT = 16
MAX_BITS = 64
# Decimal sums do not depend on summation order, so ties between languages are preserved.
EXACT_BITS = "decimal(18, 14)"
# Each distinct n-gram is looked up once per chunk of this size.
CHUNK_BYTES = 1 << 21
RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, rejected boolean"


class HashTable(NamedTuple):
    """Lookup table for 64-bit keys, stored as parallel arrays sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> "HashTable":
        hashes = mix(keys)
        order = np.argsort(hashes)
        return HashTable(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default, np.float32)
        hashes = mix(keys)
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


class Margins(NamedTuple):
    """Marginal counts over all n-grams of one length, including those not held in memory."""

    n_once: int
    n_twice: int
    # Sorted contexts, with the total count and the number of distinct following characters for each.
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    # Lower-order n-grams use continuation counts (distinct preceding characters) instead of occurrence counts.
    endings: np.ndarray
    continuations: np.ndarray

    @staticmethod
    def of(
        ngrams: np.ndarray, counts: np.ndarray, length: int, order: int
    ) -> "Margins":
        contexts, context_ids = np.unique(
            ngrams >> np.uint64(64 // order), return_inverse=True
        )
        context_stats = np.bincount(context_ids, counts), np.bincount(context_ids)
        suffix_stats = np.unique(
            _ngram_suffixes(ngrams, length - 1, order), return_counts=True
        )
        return Margins(
            (counts == 1).sum(),
            (counts == 2).sum(),
            contexts,
            *context_stats,
            *suffix_stats,
        )

    @property
    def discount(self) -> float:
        return np.clip(
            (self.n_once + 1) / (self.n_once + 2 * self.n_twice + 2), 0.1, 0.9
        )

    def shares(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
        """Return the discounted probability of each n-gram given its context."""
        totals = self.totals[
            np.searchsorted(self.contexts, ngrams >> np.uint64(64 // order))
        ]
        return ((counts - self.discount) / totals).astype(np.float32)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and per-context backoff weights for each order, starting at 1.

    An n-gram is packed into one integer with ``64 // order`` bits per character, the last character in the lowest bits.
    """

    shares: tuple[HashTable, ...]
    backoffs: tuple[HashTable, ...]

    @staticmethod
    def estimate(
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        marginals: Margins | None = None,
    ) -> "KneserNey":
        """Estimate a model from the counts of the distinct highest-order n-grams.

        If ``ngrams`` is a subset, ``marginals`` must cover the full set. The model then lacks only the discounted
        probabilities of the omitted n-grams.
        """
        discounted_probs, backoffs = [], []
        for length in range(order, 0, -1):
            if marginals is None or length < order:
                marginals = Margins.of(ngrams, counts, length, order)
            discounted_probs.append(
                HashTable.of(ngrams, marginals.shares(ngrams, counts, order))
            )
            backoffs.append(
                HashTable.of(
                    marginals.contexts,
                    marginals.discount * marginals.followers / marginals.totals,
                )
            )
            ngrams = marginals.endings
            counts = marginals.continuations
        return KneserNey(tuple(reversed(discounted_probs)), tuple(reversed(backoffs)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding characters."""
        order = len(self.shares)
        probabilities = np.full(len(ngrams), 0.5 ** (64 // order))
        for length, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs, strict=True), 1
        ):
            codes, suffixes = factorize(_ngram_suffixes(ngrams, length, order))
            suffixes = suffixes.to_numpy()
            weights = backoffs.get(suffixes >> np.uint64(64 // order), 1.0)
            probabilities = (
                discounted_probs.get(suffixes, 0.0)[codes]
                + weights[codes] * probabilities
            )
        return probabilities


@dataclass(frozen=True)
class LanguageModels:
    order: int
    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    # Rejection threshold for each language, in bits per character.
    limits: tuple[float, ...]
    # N-grams that do not fit in memory, if any: ``gram``, ``language`` (an index into ``languages``) and
    # ``saved_bits`` (the correction to subtract from the in-memory model's cost for that n-gram).
    rare_grams: DataFrame | None = None

    def in_memory(self) -> "LanguageModels":
        """Return a copy without the ``rare_grams`` DataFrame, so it can be serialised to executors."""
        return replace(self, rare_grams=None)

    def cross_entropies(
        self, texts: pa.Array, saved_bits: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of bits per character, and the number of characters scored per text.

        ``saved_bits`` holds each text's rare n-gram corrections as a list of (language index, bits) pairs.
        """
        ngrams = extract_char_ngrams(texts, self.order)
        codes, unique_ngrams = factorize(ngrams.values)
        bits = np.zeros((len(texts), len(self.models)))
        for column, model in enumerate(self.models):
            bits[:, column] = Ragged(
                -np.log2(model.probabilities(unique_ngrams.to_numpy()))[codes],
                ngrams.offsets,
            ).sums()
        if saved_bits is not None:
            rows = np.repeat(
                np.arange(len(texts)), saved_bits.value_lengths().fill_null(0)
            )
            columns, corrections = (
                field.to_numpy() for field in saved_bits.flatten().flatten()
            )
            bits[rows, columns] -= corrections
        return bits / np.maximum(ngrams.lengths, 1)[:, None], ngrams.lengths


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Fit a model and a rejection threshold per ``lang``, using labelled rows whose ``text`` contains a letter.

    All n-grams are used regardless of ``max_grams``, which only caps how many highest-order n-grams are held in memory,
    most frequent first. The rest are materialised in a table and joined to the texts. Lower orders must fit in memory.

    Each threshold targets ``false_rejection_rate`` on the language's held-out texts. It is capped at the typical
    cross-entropy of those texts reversed, a proxy for an unknown language with the same alphabet, and is at least
    halfway from their median cross-entropy to that cap. Rows are not deduplicated, and other columns are ignored.
    """
    if not 2 <= order <= 8:
        raise ValueError("order must be from 2 to 8")
    labelled = docs.select("lang", whole_text().alias("text")).where(
        col("lang").isNotNull()
    )
    labelled = labelled.where(col("text").rlike(r"\p{L}"))
    is_holdout = pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0
    split_sizes = labelled.groupBy("lang").agg(
        count_if(~is_holdout).alias("n_outside"), count_if(is_holdout).alias("n_inside")
    )
    split_sizes = split_sizes.limit(MAX_LANGUAGES + 1).collect()
    if len(split_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    is_low_resource = col("lang").isin(
        [
            row.lang
            for row in split_sizes
            if row.n_outside < MIN_TEXTS_FOR_HOLDOUT or not row.n_inside
        ]
    )

    uncalibrated = _estimate_models(
        labelled.where(~is_holdout | is_low_resource), order, max_grams
    )
    return replace(
        uncalibrated,
        limits=_calibrate(
            labelled.where(is_holdout | is_low_resource),
            uncalibrated,
            false_rejection_rate,
        ),
    )


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits per character) and ``rejected``.

    Each row is scored independently from ``text`` alone, and existing columns with these names are replaced. Ties go to
    the language that sorts first. The score is normalised over all languages plus an unknown language whose
    cross-entropy equals the predicted language's threshold, so rejected texts score below 0.5.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If ``models`` has no languages,
    every text is ``und`` with score 0, and texts with letters are not rejected.
    """
    docs, correction_cols = _join_rare_ngrams(docs, models)
    models = models.in_memory()

    def predict_language(texts: pa.Array, saved_bits: pa.Array | None = None) -> dict:
        entropies, lengths = models.cross_entropies(texts, saved_bits)
        if not models.languages:
            undetermined = {
                "lang_pred": [UNDETERMINED] * len(texts),
                "cross_entropy": [None] * len(texts),
            }
            return undetermined | {
                "score": np.zeros(len(texts)),
                "rejected": lengths == 0,
            }
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        thresholds = np.array(models.limits)[best_index]
        # Characters are not independent, so scale confidence by the square root of the length.
        logits = -np.column_stack([entropies, thresholds]) * np.sqrt(lengths)[:, None]
        scores = np.exp2(
            -min_entropy * np.sqrt(lengths) - np.logaddexp2.reduce(logits, axis=1)
        )
        return {
            "lang_pred": pa.array([*models.languages, UNDETERMINED]).take(
                np.where(lengths, best_index, len(models.languages))
            ),
            "score": np.where(lengths, np.minimum(scores, 1), 0.0),
            "cross_entropy": pa.array(min_entropy, mask=lengths == 0),
            "rejected": (lengths == 0) | (min_entropy > thresholds),
        }

    predictions = chunked_udf(predict_language, RESULT_SCHEMA, CHUNK_BYTES)(
        whole_text(), *correction_cols
    )
    return with_fields(docs, predictions).drop("_saved_bits")


def extract_char_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return the packed n-gram ending at each letter and each word end.

    Texts are left-padded with spaces. A text without letters has no n-grams.
    """
    normalized = normalize_characters(
        padded(texts, " " * (order - 1), " "), _is_letter_or_mark
    )
    keep_mask = normalized.values != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[normalized.offsets[:-1, None] + np.arange(order - 1)] = True
    symbols, offsets = normalized.where(keep_mask)
    char_bits = 64 // order
    if symbols.max(initial=0) >= 1 << char_bits:
        symbols = np.where(
            symbols < 1 << char_bits,
            symbols,
            symbols % ((1 << char_bits) - 0x80) + 0x80,
        )
    ngrams = symbols[: len(symbols) - order + 1].astype(np.uint64)
    for offset in range(1, order):
        ngrams <<= np.uint64(char_bits)
        ngrams |= symbols[offset : offset + len(ngrams)]
    cross_text_indices = offsets[1:-1, None] - np.arange(1, order)
    ngrams = Ragged(
        np.delete(ngrams, cross_text_indices.ravel()),
        lengths_to_offsets(np.diff(offsets) - order + 1),
    )
    has_letter = np.array(
        [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
    )
    return (
        ngrams
        if has_letter[ngrams.lengths > 0].all()
        else ngrams.where(has_letter[ngrams.owners])
    )


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _ngram_suffixes(ngrams: np.ndarray, length: int, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << (64 // order * length)) - 1)


def _estimate_models(labelled: DataFrame, order: int, max_grams: int) -> LanguageModels:
    """Estimate one model per language, sorted by language, leaving the thresholds uncalibrated."""

    def get_language_arrays(table: pa.Table, language: str) -> list[np.ndarray]:
        ngrams, *count_cols = (
            table.filter(pc.field("lang") == language)
            .sort_by("gram")
            .drop_columns("lang")
            .columns
        )
        return [
            ngrams.to_numpy().view(np.uint64),
            *(column.to_numpy() for column in count_cols),
        ]

    caller_scope = current_scope()
    with scratch_scope():
        counts = _count_ngrams(labelled, order)
        char_bits = 64 // order
        counts_of_counts = (count_if(col("n") == n) for n in (1, 2))
        language_stats = sorted(
            counts.groupBy("lang")
            .agg(count("*").alias("n_grams"), *counts_of_counts)
            .collect()
        )
        context = shiftrightunsigned("gram", char_bits).alias("gram")
        suffix = (
            col("gram").bitwiseAND((1 << char_bits * (order - 1)) - 1).alias("gram")
        )
        context_stats = (
            counts.groupBy("lang", context).agg(F.sum("n"), count("*")).toArrow()
        )
        suffix_stats = counts.groupBy("lang", suffix).count().toArrow()
        fits_in_memory = sum(row.n_grams for row in language_stats) <= max_grams
        frequent, rare = (
            (counts, None) if fits_in_memory else _split_by_frequency(counts, max_grams)
        )
        frequent_table = frequent.toArrow()

        marginals, models = {}, {}
        for language, _, n_once, n_twice in language_stats:
            marginals[language] = Margins(
                n_once,
                n_twice,
                *get_language_arrays(context_stats, language),
                *get_language_arrays(suffix_stats, language),
            )
            models[language] = KneserNey.estimate(
                *get_language_arrays(frequent_table, language),
                order,
                marginals[language],
            )
        if rare is not None:
            rare = caller_scope.run(
                store,
                _compute_rare_ngram_savings(rare, models, marginals, order),
                "rare-grams",
            )
    return LanguageModels(
        order, tuple(models), tuple(models.values()), (MAX_BITS,) * len(models), rare
    )


def _split_by_frequency(
    counts: DataFrame, max_grams: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` into at most ``max_grams`` rows for the most frequent n-grams, and the remaining rows.

    All rows for a given n-gram go to the same side.
    """
    totals = store(
        counts.groupBy("gram").agg(
            F.sum("n").alias("total"), count("*").alias("n_languages")
        ),
        "grams",
    )
    ranked = with_sequence(
        totals, [], [-col("total"), col("gram")], weight=col("n_languages")
    )
    fits_in_memory = (col("preceding") + col("n_languages") <= max_grams).alias("fits")
    flagged = store(
        counts.join(ranked.select("gram", fits_in_memory), "gram"), "marked-grams"
    )
    return flagged.where("fits").select(counts.columns), flagged.where(
        "NOT fits"
    ).select(counts.columns)


def _compute_rare_ngram_savings(
    rare_counts: DataFrame,
    models: dict[str, KneserNey],
    marginals: dict[str, Margins],
    order: int,
) -> DataFrame:
    """Build ``LanguageModels.rare_grams`` from the counts omitted from the in-memory models."""

    def compute_saved_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], language))
                ngrams = rows["gram"].to_numpy().view(np.uint64)
                discounted_probs = marginals[language].shares(
                    ngrams, rows["n"].to_numpy(), order
                )
                saved_bits = np.log2(
                    1 + discounted_probs / models[language].probabilities(ngrams)
                )
                language_index = np.full(
                    len(ngrams), list(models).index(language), np.int32
                )
                yield pa.record_batch(
                    {
                        "gram": rows["gram"],
                        "language": language_index,
                        "saved_bits": saved_bits,
                    }
                )

    return rare_counts.mapInArrow(
        compute_saved_bits, "gram bigint, language int, saved_bits double"
    )


def _join_rare_ngrams(
    docs: DataFrame, models: LanguageModels
) -> tuple[DataFrame, list[Column]]:
    """Add each text's rare n-gram corrections as ``_saved_bits``, and return the DataFrame and the added columns.

    No column is added if there are no rare n-grams. An n-gram held in memory by any model is not rare in any language,
    so those n-grams are filtered out before the join.
    """
    if models.rare_grams is None:
        return docs, []
    order = models.order
    frequent_hashes = np.unique(
        np.concatenate([model.shares[-1].hashes for model in models.models])
    )

    def extract_missing_ngrams(column: pa.Array) -> dict:
        ngrams = extract_char_ngrams(column, order)
        codes, unique_ngrams = factorize(ngrams.values)
        hashes = mix(unique_ngrams.to_numpy())
        is_missing = frequent_hashes.searchsorted(
            hashes
        ) == frequent_hashes.searchsorted(hashes, "right")
        return {"grams": ngrams.where(is_missing[codes]).to_lists()}

    digest = unhex(sha2(whole_text(), 256))
    ngrams = chunked_udf(extract_missing_ngrams, "grams array<bigint>", CHUNK_BYTES)(
        whole_text()
    )["grams"]
    distinct_texts = docs.select(
        digest.alias("_digest"), ngrams.alias("grams")
    ).dropDuplicates(["_digest"])
    corrections = (
        distinct_texts.select("_digest", explode("grams").alias("gram"))
        .join(models.rare_grams, "gram")
        .groupBy("_digest", "language")
        .agg(F.sum(col("saved_bits").cast(EXACT_BITS)).cast("double").alias("bits"))
        .groupBy("_digest")
        .agg(collect_list(struct("language", "bits")).alias("_saved_bits"))
    )
    joined = join_lookup(
        docs.withColumn("_digest", digest), store(corrections, "saved-bits"), "_digest"
    )
    return joined.drop("_digest"), [col("_saved_bits")]


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language and materialise the result as ``lang``, ``gram`` and ``n``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunks(texts, CHUNK_BYTES):
                    ngrams, counts = pc.value_counts(
                        extract_char_ngrams(texts[chunk], order).values.view(np.int64)
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    return store(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts"
    )


def _calibrate(
    labelled: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> tuple[float, ...]:
    """Compute each language's rejection threshold from cross-entropy histograms of its original and reversed texts."""
    if not models.languages:
        return ()
    both_directions = posexplode(array("text", reverse("text"))).alias("side", "text")
    texts = labelled.where(col("lang").isin(*models.languages)).select(
        "lang", both_directions
    )
    texts, correction_cols = _join_rare_ngrams(texts, models)
    models = models.in_memory()

    def compute_label_entropy(
        column: pa.Array, labels: pa.Array, saved_bits: pa.Array | None = None
    ) -> dict:
        label_indices = (
            np.arange(len(column)),
            pc.index_in(labels, pa.array(models.languages)).to_numpy(),
        )
        return {"bits": models.cross_entropies(column, saved_bits)[0][label_indices]}

    entropy_struct = chunked_udf(compute_label_entropy, "bits double", CHUNK_BYTES)(
        "text", "lang", *correction_cols
    )
    entropies = texts.select("lang", "side", entropy_struct["bits"].alias("bits"))
    entropy_bin = ceil(least("bits", lit(MAX_BITS)) * STEPS_PER_BIT)
    histograms = np.zeros((len(models.languages), 2, MAX_BITS * STEPS_PER_BIT + 1))
    for language, direction, bin_index, n_texts in (
        entropies.groupBy("lang", "side", entropy_bin).count().collect()
    ):
        histograms[models.languages.index(language), direction, bin_index] = n_texts

    def quantile(histogram: np.ndarray, q: float) -> float:
        return (
            float(np.searchsorted(np.cumsum(histogram), q * histogram.sum()))
            / STEPS_PER_BIT
        )

    def compute_threshold(forward_hist: np.ndarray, reversed_hist: np.ndarray) -> float:
        # Reversal barely raises cross-entropy in logographic scripts, so use at least twice the forward median.
        unknown_entropy = max(
            quantile(reversed_hist, 0.5), 2 * quantile(forward_hist, 0.5)
        )
        return min(
            max(
                quantile(forward_hist, 1 - false_rejection_rate),
                (quantile(forward_hist, 0.5) + unknown_entropy) / 2,
            ),
            unknown_entropy,
        )

    return tuple(compute_threshold(*histogram_pair) for histogram_pair in histograms)
