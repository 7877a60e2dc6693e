"""Tag toxic spans with a conditional random field (CRF), and score documents from its marginals.

Training requires only document-level labels:

1. *Cues*, the words and word prefixes associated with toxicity, are selected from counts over all labelled documents.
2. On a bounded sample, a noisy-OR model estimates the probability that each cue makes a document toxic. In toxic
   documents, tokens with high-probability cues are labelled toxic. Annotated spans are used as given.
3. The CRF is trained on those token labels, using the cues of each token and its neighbours as features.
4. Logistic regression calibrates a text's expected toxic token count and length into a document-level probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from nextread.llm.arrays import (
    Ragged,
    WordSpans,
    iter_chunks,
    count_values_per_row,
    expand_counts,
    extract_normalized_words,
    lengths_to_offsets,
    build_struct_lists,
    hash_windows,
)
from nextread.llm.corpus import chunked_udf, store, whole_text, with_fields
from nextread.llm.crf import TokenSequences, Crf, fit_crf
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import scratch_scope, create_small_dataframe

register_pickle_by_value(__name__)

# Longer words are stemmed to a prefix of this length, so that inflected forms share a cue.
STEM_LENGTH = 5
# Cue selection thresholds: the ratio of toxic to clean document frequency, and the chi-squared statistic.
MIN_LIFT = 5
MIN_CHI_SQUARED = 10
# More iterations would concentrate probability on the fewest cues that explain the labels, suppressing their synonyms.
EM_ITERATIONS = 6
MIN_CUE_PROBABILITY = 0.1
SHINGLE_WORDS = 5
# Texts longer than this fraction of the character budget are sampled last, from whatever budget remains.
LONG_TEXT_SHARE = 0.05
# Prior log-odds that a token or text is toxic.
PRIOR_LOG_ODDS = -5.0
CRF_PENALTY = 0.1
CRF_STEPS = 30
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
RESULT_SCHEMA = "score double, n_toxic_tokens double, toxic_spans array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    field: Crf
    # Calibration coefficients: the intercept, then the weights for log toxic token count and log total token count.
    curve: np.ndarray


@scratch_scope()
def fit_toxicity_model(
    examples: DataFrame,
    spans_column: str | None = None,
    max_documents: int = 3_000,
    max_characters: int = 4_000_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``text``, ``toxic`` (0 or 1) and, optionally, the code point spans in ``spans_column``.

    Cues are counted over all examples. The rest is fitted on a hash-based sample of at most ``max_documents`` whole
    texts and ``max_characters`` per label. Texts that exceed the remaining character budget are skipped, and those over
    ``LONG_TEXT_SHARE`` of ``max_characters`` are sampled last, so they cannot displace shorter ones.
    Unlabelled rows are ignored, and duplicate examples count once. Null text is treated as empty, and other columns are
    ignored. If there are no toxic examples, every text gets a low score.
    """
    spans = col(spans_column) if spans_column else lit(None)
    labelled = examples.where("toxic IS NOT NULL").select(
        whole_text().alias("text"),
        (col("toxic").cast("int") != 0).alias("toxic"),
        spans.cast(SPANS_TYPE).alias("spans"),
    )
    labelled = store(
        labelled.distinct().withColumn("draw", xxhash64("text", "toxic", "spans")),
        "examples",
    )
    label_counts = dict(labelled.groupBy("toxic").count().collect())
    n_by_label = np.array([label_counts.get(False, 0), label_counts.get(True, 0)])
    cues = _find_cues(labelled, n_by_label, max_cues)
    sample = _draw_sample(labelled, max_documents, max_characters)

    texts, annotations = (sample[name].combine_chunks() for name in ("text", "spans"))
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    # Weight each sampled text by the inverse of its label's sampling rate.
    row_weights = (n_by_label / np.maximum(np.bincount(is_toxic, minlength=2), 1))[
        is_toxic.astype(int)
    ]
    chunks = [
        _Part.of(
            extract_normalized_words(texts[rows]),
            cues,
            is_toxic[rows],
            annotations[rows],
        )
        for rows in iter_chunks(texts)
    ]
    cue_probs = _estimate_cue_probabilities(
        chunks, is_toxic, row_weights / _near_duplicate_group_sizes(texts), len(cues)
    )
    training_data = [
        (chunk.chain, chunk.tags(cue_probs)) for chunk in chunks if chunk.offsets[-1]
    ]
    prior = Crf(np.append(np.zeros(4 + 1 + 3 * len(cues)), PRIOR_LOG_ODDS))
    crf = fit_crf(training_data, prior, CRF_PENALTY, CRF_STEPS)
    features = [
        _build_calibration_features(Ragged(crf.marginals(chunk.chain), chunk.offsets))
        for chunk in chunks
    ]
    return ToxicityModel(
        cues,
        crf,
        _fit_calibration_curve(
            np.vstack([np.zeros((0, 3)), *features]), is_toxic, row_weights
        ),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``n_toxic_tokens`` (expected count) and ``toxic_spans``.

    A span is a run of tokens with marginals of at least ``span_threshold``, given as code point offsets (end exclusive)
    and a mean marginal. Only ``text`` is read, rows are scored independently, and existing output columns are
    overwritten. Text that is null or has no letters or digits scores 0 and has no spans.
    """

    def score_batch(column: pa.Array) -> dict:
        words = extract_normalized_words(column)
        sequences = _build_crf_features(words, model.cues)
        marginals = Ragged(model.field.marginals(sequences), words.offsets)
        is_toxic = marginals.values >= span_threshold
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~sequences.begins_text
        first_tokens = np.flatnonzero(is_toxic & ~continues_span)
        last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        row_ids = np.searchsorted(words.offsets, first_tokens, "right") - 1
        base = words.text.offsets[row_ids]
        n_tokens = last_tokens - first_tokens + 1
        span_scores = (
            Ragged(marginals.values[is_toxic], lengths_to_offsets(n_tokens)).sums()
            / n_tokens
        )
        spans = {
            "start": words.starts[first_tokens] - base,
            "end": words.ends[last_tokens] - base,
            "score": span_scores,
        }
        return {
            "score": _sigmoid(_build_calibration_features(marginals) @ model.curve)
            * (marginals.lengths > 0),
            "n_toxic_tokens": marginals.sums(),
            "toxic_spans": build_struct_lists(len(column), row_ids, **spans),
        }

    return with_fields(docs, chunked_udf(score_batch, RESULT_SCHEMA)(whole_text()))


@dataclass(frozen=True)
class _Part:
    """A chunk of sampled texts.

    ``is_marked`` flags tokens in an annotated span. ``is_suspect`` flags tokens in a toxic text with no annotations.
    """

    chain: TokenSequences
    offsets: np.ndarray
    is_marked: np.ndarray
    is_suspect: np.ndarray

    @staticmethod
    def of(
        words: WordSpans, cues: np.ndarray, is_toxic: np.ndarray, spans: pa.Array
    ) -> "_Part":
        is_marked = np.zeros(len(words.starts), bool)
        annotations = [row or [] for row in spans.to_pylist()]
        for base, text_end, row in zip(
            words.text.offsets[:-1], words.text.offsets[1:], annotations, strict=True
        ):
            for span in filter(None, row):
                start, end = (
                    min(base + max(span[key] or 0, 0), text_end)
                    for key in ("start", "end")
                )
                is_marked[
                    np.searchsorted(words.ends, start, "right") : np.searchsorted(
                        words.starts, end
                    )
                ] = True
        is_suspect = np.repeat(
            is_toxic & np.array([not row for row in annotations]),
            np.diff(words.offsets),
        )
        return _Part(
            _build_crf_features(words, cues), words.offsets, is_marked, is_suspect
        )

    def tags(self, cue_probs: np.ndarray) -> np.ndarray:
        has_toxic_cue = (
            1 - (1 - cue_probs[self.chain.features[:2]]).prod(axis=0)
            >= MIN_CUE_PROBABILITY
        )
        return (self.is_marked | (self.is_suspect & has_toxic_cue)).astype(np.int64)


def _hash_tokens(words: WordSpans) -> np.ndarray:
    """Return two rows: word hashes and stem hashes. The stem hash is 0 for words no longer than ``STEM_LENGTH``."""
    stems = (words.hashes(STEM_LENGTH).values + np.uint64(1)) * (
        words.ends - words.starts > STEM_LENGTH
    )
    return np.stack([words.hashes().values, stems]).view(np.int64)


def _build_crf_features(words: WordSpans, cues: np.ndarray) -> TokenSequences:
    """Build each token's features from the cues of its own word and stem, the previous word and the next word.

    Each of the three positions has its own 1-based range of cue ids. Feature 0 means no cue, and the last is the bias.
    """
    keys, n_cues = _hash_tokens(words), len(cues)
    cue_ids = (
        pc.index_in(keys.ravel(), pa.array(cues))
        .fill_null(-1)
        .to_numpy()
        .reshape(keys.shape)
        + 1
    )
    begins_text = np.zeros(len(words.starts), bool)
    begins_text[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    prev_ids = np.roll(cue_ids[0], 1) * ~begins_text
    next_ids = np.roll(cue_ids[0] * ~begins_text, -1)
    neighbours = [
        np.where(prev_ids, prev_ids + n_cues, 0),
        np.where(next_ids, next_ids + 2 * n_cues, 0),
    ]
    return TokenSequences(
        np.vstack([cue_ids, *neighbours, np.full_like(prev_ids, 3 * n_cues + 1)]),
        begins_text,
    )


def _find_cues(
    labelled: DataFrame, n_by_label: np.ndarray, max_cues: int
) -> np.ndarray:
    """Return the hashes of the words and stems most associated with toxic documents, ranked by chi-squared."""
    n_clean, n_toxic = n_by_label.tolist()

    def count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = []
            for rows in iter_chunks(batch["text"]):
                words = extract_normalized_words(batch["text"][rows])
                keys, _ = count_values_per_row(
                    Ragged(_hash_tokens(words).T.ravel(), 2 * words.offsets)
                )
                occurrences.append(
                    pa.table(
                        {
                            "cue": keys.values,
                            "toxic": batch["toxic"][rows]
                            .cast("int8")
                            .take(keys.owners),
                        }
                    )
                )
            by_cue = pa.concat_tables(occurrences).group_by("cue", use_threads=False)
            sums = by_cue.aggregate([("toxic", "sum"), ("toxic", "count")])
            totals = pa.table(
                {
                    "cue": sums["cue"],
                    "n_toxic": sums["toxic_sum"],
                    "n": sums["toxic_count"],
                }
            )
            yield from totals.to_batches()

    partials = labelled.select("text", "toxic").mapInArrow(
        count_cues, "cue bigint, n_toxic bigint, n bigint"
    )
    counts = (
        partials.where("cue != 0")
        .groupBy("cue")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    chi_squared = (col("n_toxic") - base_rate * col("n")) ** 2 / (
        col("n") * base_rate * (1 - base_rate)
    )
    meets_min_lift = (
        col("n_toxic") * (1 - base_rate)
        >= MIN_LIFT * (col("n") - col("n_toxic")) * base_rate
    )
    cues = counts.where(
        (col("n_toxic") > 1) & meets_min_lift & (chi_squared >= MIN_CHI_SQUARED)
    )
    return np.array(
        [
            row.cue
            for row in cues.orderBy(chi_squared.desc(), "cue").limit(max_cues).collect()
        ],
        np.int64,
    )


def _draw_sample(
    labelled: DataFrame, max_documents: int, max_characters: int
) -> pa.Table:
    def sample_keys(has_label: Column) -> Iterator[tuple[int]]:
        sizes = labelled.where(has_label).select("draw", length("text").alias("size"))
        is_long = col("size") > LONG_TEXT_SHARE * max_characters
        candidates = (
            sizes.where(col("size") <= max_characters)
            .orderBy(is_long, "draw")
            .limit(max_documents)
        )
        remaining_chars = max_characters
        for key, size in candidates.collect():
            if size <= remaining_chars:
                remaining_chars -= size
                yield (key,)

    keys = create_small_dataframe(
        labelled.sparkSession,
        [*sample_keys(col("toxic")), *sample_keys(~col("toxic"))],
        "draw bigint",
    )
    return labelled.join(broadcast(keys), "draw", "left_semi").toArrow().sort_by("draw")


def _near_duplicate_group_sizes(texts: pa.Array) -> np.ndarray:
    """Count the texts that share each text's MinHash, so that near duplicates can be downweighted."""
    min_hashes = []
    for rows in iter_chunks(texts):
        shingles = hash_windows(
            extract_normalized_words(texts[rows]).hashes(),
            SHINGLE_WORDS,
            keep_short=True,
        )
        min_hashes += [
            hashes.min(initial=2**64 - 1)
            for hashes in np.split(shingles.values, shingles.offsets[1:-1])
        ]
    _, group_ids, sizes = np.unique(min_hashes, return_inverse=True, return_counts=True)
    return sizes[group_ids]


def _estimate_cue_probabilities(
    chunks: list[_Part], is_toxic: np.ndarray, row_weights: np.ndarray, n_cues: int
) -> np.ndarray:
    """Estimate the probability that each cue alone makes a document toxic, using expectation maximisation.

    Index 0 means no cue and has probability 0.
    """
    doc_cues = [
        count_values_per_row(
            Ragged(chunk.chain.features[:2].T.ravel(), 2 * chunk.offsets)
        )[0]
        for chunk in chunks
    ]
    cue_ids = np.concatenate(
        [np.zeros(0, np.int64), *(keys.values for keys in doc_cues)]
    )
    row_ids, _ = expand_counts(
        np.concatenate([np.zeros(0, np.int64), *(keys.lengths for keys in doc_cues)])
    )
    weights = row_weights / row_weights[is_toxic].max(initial=1)
    # Add a pseudocount of one clean document per cue, so rare words do not overfit the few texts that contain them.
    smoothed_counts = np.bincount(cue_ids, weights[row_ids], n_cues + 1) + 1
    cue_ids, row_ids = (
        cue_ids[is_toxic[row_ids] & (cue_ids > 0)],
        row_ids[is_toxic[row_ids] & (cue_ids > 0)],
    )
    # Initialise each cue's probability from its document frequency among toxic texts.
    cue_probs = np.bincount(cue_ids, weights[row_ids], n_cues + 1) / (
        weights[is_toxic].sum() + 1
    )
    for _ in range(EM_ITERATIONS):
        doc_probs = 1 - 0.99 * np.exp(
            np.bincount(row_ids, np.log1p(-cue_probs[cue_ids]), len(is_toxic))
        )
        cue_probs = (
            cue_probs
            * np.bincount(cue_ids, weights[row_ids] / doc_probs[row_ids], n_cues + 1)
            / smoothed_counts
        )
    return cue_probs


def _build_calibration_features(marginals: Ragged) -> np.ndarray:
    n_tokens = marginals.lengths
    return np.column_stack(
        [
            np.ones(len(n_tokens)),
            np.log(marginals.sums() + 0.1),
            np.log((n_tokens + 1) / 300),
        ]
    )


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, row_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with damped Newton steps. The prior is that toxic tokens raise an otherwise low score."""
    prior = np.array([0.0, 2.0, 0.0] if is_toxic.any() else [PRIOR_LOG_ODDS, 0.0, 0.0])
    coefficients = prior.copy()
    weights = row_weights / row_weights.max(initial=1)
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (is_toxic - predicted)) - (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + np.eye(3)
        coefficients += np.clip(np.linalg.solve(hessian, gradient), -0.25, 0.25)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
