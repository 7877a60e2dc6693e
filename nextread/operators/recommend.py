"""Exact top-k recommendations for all readers, without scoring every reader-article pair.

Readers with equivalent model inputs form a segment and get the same score for every article. A tree model only
compares reader features with its split thresholds, and other models use three low-cardinality features, so there are
few segments. Each article is scored once per segment, each segment is ranked only to the depth its readers need, and
readers are joined to their segment's ranking. The cost is O(readers + articles).
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from nextread.columns import DISPLAY_COLUMNS, READER_INPUTS, as_doubles, require_columns
from nextread.models.scorer import Scorer
from nextread.operators.articles import get_latest_articles
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import get_top_n_per_group
from nextread.operators.unread import get_candidate_ranks
from nextread.session import run_concurrently, register_pickle_by_value
from nextread.sources.scratch import current_scope, materialize

register_pickle_by_value(__name__)

DEFAULT_TOP_K = 5
MIN_SCORE = 15.0
# An unknown ID at least this long is a cold-start reader; a shorter one is invalid input.
READER_ID_LENGTH = 64
COLD_START_SEGMENT = -1
# Capped because the segments are serialized with every scoring task.
MAX_SEGMENTS = 100_000
SHORT_LIST_THRESHOLD = 100
# Small enough for a chunk's scores to fit in the CPU cache.
SCORES_PER_CHUNK = 32_768
# A task flushes its buffer when it still exceeds this many rows after pruning.
MAX_BUFFERED_CANDIDATES = 1_000_000


class Reach(NamedTuple):
    """Cutoff for a segment's ranking, which ends at ``depth`` or ``min_score``, whichever comes first."""

    depth: int
    min_score: float

    def widened(self, other: "Reach") -> "Reach":
        return Reach(max(self.depth, other.depth), min(self.min_score, other.min_score))


def is_valid_reader_id(user_id: Column) -> Column:
    return length(user_id) >= READER_ID_LENGTH


class Recommender:
    """Ranks ``candidates`` by model score for known ``readers`` and by recency for cold-start readers."""

    def __init__(self, readers: DataFrame, candidates: DataFrame, model: Scorer):
        self.model = model
        self._article_inputs = [
            name for name in model.input_names if name not in READER_INPUTS
        ]
        require_columns(readers, ("user_id", *READER_INPUTS), "the reader inputs")
        require_columns(
            candidates,
            ("page_id", *self._article_inputs, *DISPLAY_COLUMNS),
            "the article inputs",
        )
        canonical_features = readers.select(
            "user_id", *map(self._stand_in, READER_INPUTS)
        )
        segment = shiftrightunsigned(xxhash64(*READER_INPUTS), 1)
        inputs = {
            "reader-segments": canonical_features.withColumn("segment", segment),
            "candidates": candidates,
        }
        materialized = run_concurrently(
            readers.sparkSession,
            {name: partial(materialize, inputs[name], name) for name in inputs},
        )
        self._stand_ins, self._candidates = materialized.values()
        self._segment_of_reader = self._stand_ins.select("user_id", "segment")
        self._scope = current_scope()
        self._lists: DataFrame | None = None
        self._reaches: dict[int, Reach] = {}

    def recommend(
        self, users: DataFrame, top_k: int = DEFAULT_TOP_K, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the top-k recommendations, one row per ``user_id`` and rank."""
        requests = users.withColumns(
            {"max_results": lit(top_k), "min_score": lit(min_score)}
        )
        cutoffs = dict.fromkeys(
            [*self._segments, COLD_START_SEGMENT], Reach(top_k, min_score)
        )
        recommendations = self._look_up(self._with_segment(requests), cutoffs)
        return recommendations.select(
            "user_id", "place", "page_id", "score", "cold_start", *DISPLAY_COLUMNS
        )

    def fulfil(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and rank. Each request specifies ``user_id``, ``max_results`` and ``min_score``.

        The minimum score does not apply to cold-start readers. ``requests`` is scanned twice.
        """
        requests = self._with_segment(requests)
        segment_cutoffs = (
            requests.groupBy("segment")
            .agg(F.max("max_results"), F.min("min_score"))
            .collect()
        )
        return self._look_up(
            requests,
            {
                segment: Reach(depth, min_score)
                for segment, depth, min_score in segment_cutoffs
            },
        )

    def recommend_unread(
        self, reads: DataFrame, top_k: int = DEFAULT_TOP_K, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return each known reader's top-k articles, excluding those in ``reads``, for any history size.

        A shallow ranking is enough for most readers. Any other reader with n reads needs at most n + ``top_k``
        ranks, and only those readers' segments are ranked deeper.
        """
        reads = reads.select("user_id", "page_id")
        shallow_cutoff = Reach(SHORT_LIST_THRESHOLD + top_k, min_score)
        rankings = materialize(
            self._ranked_lists(dict.fromkeys(self._segments, shallow_cutoff)),
            "segment-lists",
        )
        shallow_results = materialize(
            _get_top_unread(self._segment_of_reader, reads, rankings, top_k),
            "unread-lists",
        )
        truncated_segments = [
            row.segment
            for row in rankings.where(col("place") == shallow_cutoff.depth).collect()
        ]
        completed_readers = shallow_results.where(col("place") == top_k)
        truncated_segment_readers = self._segment_of_reader.where(
            col("segment").isin(truncated_segments)
        )
        pending_readers = truncated_segment_readers.join(
            completed_readers, "user_id", "left_anti"
        )
        if top_k < 1 or pending_readers.isEmpty():
            return shallow_results
        pending_readers = materialize(
            pending_readers.join(reads.groupBy("user_id").count(), "user_id"),
            "avid-readers",
        )
        max_read_counts = (
            pending_readers.groupBy("segment").agg(F.max("count")).collect()
        )
        deep_rankings = self._ranked_lists(
            {
                segment: Reach(n_reads + top_k, min_score)
                for segment, n_reads in max_read_counts
            }
        )
        deep_results = _get_top_unread(
            pending_readers.drop("count"),
            reads,
            materialize(deep_rankings, "segment-lists"),
            top_k,
        )
        return shallow_results.join(
            pending_readers, "user_id", "left_anti"
        ).unionByName(deep_results)

    def contenders(self, cutoffs: Mapping[int, Reach]) -> DataFrame:
        """Score the candidates and return each partition's top articles for each of the given segments."""
        segments = np.array(list(cutoffs), np.int64)
        segment_features = np.array(
            [self._segments[segment] for segment in cutoffs]
        ).reshape(-1, len(READER_INPUTS))
        depths, min_scores = (
            np.array(list(cutoffs.values()), np.float64).reshape(-1, 2).T
        )
        readers = {
            name: segment_features[:, [index]]
            for index, name in enumerate(READER_INPUTS)
        }
        article_features = self._candidates.select(
            "page_id", *as_doubles(self._article_inputs)
        )
        return article_features.mapInArrow(
            partial(
                _score_top_candidates,
                self.model,
                readers,
                segments,
                depths.astype(np.int64),
                min_scores,
            ),
            "segment bigint, page_id string, score double, depth bigint",
        )

    def _stand_in(self, name: str) -> Column:
        """Map a reader feature to a canonical value that scores identically and is shared by the whole segment."""
        value = col(name).cast("double")
        thresholds = self.model.thresholds(name)
        if thresholds == []:
            return lit(0.0).alias(name)
        if thresholds:
            thresholds_sql = ", ".join(
                f"double('{threshold!r}')" for threshold in (*thresholds, math.inf)
            )
            value = expr(
                f"array_min(filter(array({thresholds_sql}), cut -> cut >= double({name})))"
            )
        return coalesce(value, lit(math.nan)).alias(name)

    @cached_property
    def _segments(self) -> dict[int, list[float]]:
        """Mapping from each non-empty segment to its canonical feature values."""
        rows = (
            self._stand_ins.select("segment", *READER_INPUTS)
            .distinct()
            .limit(MAX_SEGMENTS + 1)
            .collect()
        )
        if len(rows) > MAX_SEGMENTS:
            raise ValueError(
                f"model {self.model.version} tells more than {MAX_SEGMENTS} kinds of reader apart"
            )
        return {segment: features for segment, *features in rows}

    def _with_segment(self, requests: DataFrame) -> DataFrame:
        segment = coalesce(
            "segment", when(is_valid_reader_id(col("user_id")), COLD_START_SEGMENT)
        )
        segmented_requests = join_lookup(
            requests, self._segment_of_reader, "user_id"
        ).withColumn("segment", segment)
        return segmented_requests.where("segment IS NOT NULL AND max_results > 0")

    def _look_up(self, requests: DataFrame, cutoffs: Mapping[int, Reach]) -> DataFrame:
        """Join requests to rankings on segment and rank bucket, which spreads very long lists across tasks."""
        max_rank = least(
            "max_results",
            lit(
                self._reachable(
                    max([1, *(cutoff.depth for cutoff in cutoffs.values())])
                )
            ),
        )
        bucketed_requests = requests.withColumn(
            "shelf", explode(sequence(lit(0), _get_rank_bucket(max_rank)))
        )
        return (
            bucketed_requests.join(
                self._display_lists(cutoffs).withColumn(
                    "shelf", _get_rank_bucket(col("place"))
                ),
                ["segment", "shelf"],
            )
            .withColumn("cold_start", col("segment") == COLD_START_SEGMENT)
            .where("place <= max_results AND (cold_start OR score >= min_score)")
            .drop("segment", "shelf")
        )

    def _reachable(self, depth: int) -> int:
        """Cap ``depth`` at the number of candidates, skipping the count for small depths."""
        return (
            depth
            if depth <= SHORT_LIST_THRESHOLD
            else min(depth, max(self._n_candidates, 1))
        )

    @cached_property
    def _n_candidates(self) -> int:
        return self._candidates.count()

    def _ranked_lists(self, cutoffs: Mapping[int, Reach]) -> DataFrame:
        """Rank the top articles for each of the given segments, breaking ties by ascending ``page_id``."""
        max_depth = self._reachable(
            max([0, *(cutoff.depth for cutoff in cutoffs.values())])
        )
        ranked = get_top_n_per_group(
            self.contenders(cutoffs),
            ["segment"],
            [-col("score"), col("page_id")],
            max_depth,
        )
        return ranked.where("place <= depth").drop("depth")

    def _display_lists(self, cutoffs: Mapping[int, Reach]) -> DataFrame:
        """Return rankings with display columns, cached for the recommender's lifetime or until a cutoff widens."""
        merged_cutoffs = {
            segment: cutoff.widened(self._reaches.get(segment, cutoff))
            for segment, cutoff in cutoffs.items()
        }
        if self._lists is None or not merged_cutoffs.items() <= self._reaches.items():
            self._reaches |= merged_cutoffs
            scoring_cutoffs = dict(self._reaches)
            n_latest = self._reachable(
                scoring_cutoffs.pop(COLD_START_SEGMENT, Reach(0, 0)).depth
            )
            display_df = self._candidates.select("page_id", *DISPLAY_COLUMNS)
            latest = get_latest_articles(display_df, n_latest).withColumn(
                "segment", lit(COLD_START_SEGMENT)
            )
            rankings = (
                self._ranked_lists(scoring_cutoffs)
                .join(display_df, "page_id")
                .unionByName(latest, allowMissingColumns=True)
            )
            self._lists = self._scope.run(materialize, rankings, "segment-lists")
        return self._lists


def recommend_latest_to_new_readers(
    users: DataFrame,
    histories: DataFrame,
    catalogue: DataFrame,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend the latest articles in the full catalogue to each valid ``user_id`` with no history."""
    new_readers = (
        users.select("user_id")
        .where(is_valid_reader_id(col("user_id")))
        .distinct()
        .join(histories.select("user_id").distinct(), "user_id", "left_anti")
    )
    reader_ranks = new_readers.withColumn(
        "place", explode(sequence(lit(1), lit(top_k)))
    )
    return join_lookup(
        reader_ranks,
        get_latest_articles(catalogue.select("page_id", *DISPLAY_COLUMNS), top_k),
        "place",
        "inner",
    )


def collect_in_rank_order(column: str) -> Column:
    """Aggregate ``column`` into an array ordered by rank, preserving nulls."""
    return sort_array(collect_list(struct("place", column))).getField(column)


def _get_rank_bucket(rank: Column) -> Column:
    """Map a rank to its bucket. Bucket 0 holds the default top-k; n ranks span O(sqrt(n)) buckets of size O(sqrt(n))."""
    return sqrt((rank - 1) / DEFAULT_TOP_K).cast("int")


def _get_top_unread(
    readers: DataFrame, reads: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` articles in each reader's segment ranking, excluding that reader's ``reads``."""
    read_ranks = join_lookup(
        join_lookup(reads, readers, "user_id", "inner"),
        rankings.select("segment", "page_id", "place"),
        ["segment", "page_id"],
        "inner",
    )
    candidate_ranks = get_candidate_ranks(
        read_ranks.unionByName(readers, allowMissingColumns=True),
        ["user_id", "segment"],
        top_k,
    )
    unread = join_lookup(
        candidate_ranks.where(~col("is_read")), rankings, ["segment", "place"], "inner"
    )
    top_unread = get_top_n_per_group(
        unread.withColumnRenamed("place", "listed_at"),
        ["user_id"],
        [col("listed_at")],
        top_k,
    )
    return top_unread.select("user_id", "place", "page_id", "score")


def _score_top_candidates(
    model: Scorer,
    readers: Mapping[str, np.ndarray],
    segments: np.ndarray,
    depths: np.ndarray,
    min_scores: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score a partition's articles for every segment, maintaining a running top-k per segment."""
    score_thresholds = np.where(depths > 0, min_scores, np.inf)

    def prune_to_top_k(tables: list[pa.Table]) -> pa.Table:
        sort_keys = [
            ("row", "ascending"),
            ("score", "descending"),
            ("page_id", "ascending"),
        ]
        table = pa.concat_tables(tables).sort_by(sort_keys)
        segment_idx = table["row"].to_numpy()
        ranks = np.arange(1, len(segment_idx) + 1) - segment_idx.searchsorted(
            segment_idx
        )
        is_last = ranks == depths[segment_idx]
        score_thresholds[segment_idx[is_last]] = table["score"].to_numpy()[is_last]
        return table.filter(ranks <= depths[segment_idx])

    def to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
        segment_idx = table["row"].to_numpy()
        columns = {
            "segment": segments[segment_idx],
            "page_id": table["page_id"],
            "score": table["score"],
            "depth": depths[segment_idx],
        }
        return pa.table(columns).to_batches()

    chunk_size = max(SCORES_PER_CHUNK // max(len(segments), 1), 1)
    buffer, n_buffered, n_retained = [], 0, 0
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        articles = {
            name: chunk[name].to_numpy(zero_copy_only=False)
            for name in chunk.schema.names[1:]
        }
        scores = np.broadcast_to(
            model.predict_grid(readers, articles), (len(segments), len(chunk))
        )
        segment_idx, article_idx = np.nonzero(scores >= score_thresholds[:, None])
        buffer.append(
            pa.table(
                {
                    "row": segment_idx,
                    "page_id": chunk["page_id"].take(article_idx),
                    "score": scores[segment_idx, article_idx],
                }
            )
        )
        n_buffered += len(segment_idx)
        if n_buffered >= 2 * n_retained:
            buffer = [prune_to_top_k(buffer)]
            if len(buffer[0]) > MAX_BUFFERED_CANDIDATES:
                yield from to_output_batches(buffer.pop())
            n_buffered = n_retained = sum(map(len, buffer))
    if buffer:
        yield from to_output_batches(prune_to_top_k(buffer))
