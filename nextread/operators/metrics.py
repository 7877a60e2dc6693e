"""Ranking metrics: NDCG for scored rows and hit rates for recommendation lists."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from nextread.models.scorer import Scorer
from nextread.operators.holdout import collect_ground_truth, get_ground_truth_reads
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import nulls_last, get_top_n_per_group
from nextread.operators.recommend import collect_in_rank_order
from nextread.sources.scratch import materialize, scratch_scope, create_small_dataframe

NDCG_CUTOFF = 10
MODELS_AT_ONCE = 16


def ndcg(
    scored: DataFrame, group_keys: Sequence[str] = (), cutoff: int = NDCG_CUTOFF
) -> DataFrame:
    """Compute NDCG at ``cutoff`` per group, or over all rows without ``group_keys``, using ``target`` as the gain.

    Rows with the same ``score`` get their mean gain, so the order within ties does not matter. Ties are
    aggregated first, and only each group's top ``cutoff`` distinct scores are processed in a single task.
    """
    # Each group's three rankings share the same steps; 'all' ties every row and provides the row count.
    rankings = "stack(3, 'model', double(score), 'ideal', double(target), 'all', 0D) AS (ranking, level)"
    ranking_keys = [*group_keys, "ranking"]
    ties = (
        scored.selectExpr(*group_keys, "target", rankings)
        .groupBy(*ranking_keys, "level")
        .agg(count("*").alias("n"), avg("target").alias("gain"))
    )
    level_desc = -col("level")
    discount_sums = lit(
        [0.0, *accumulate(1 / math.log2(rank + 1) for rank in range(1, cutoff + 1))]
    )

    def cumulative_discount(rank: Column) -> Column:
        return get(discount_sums, least(rank, lit(cutoff)).cast("int"))

    def sum_for_ranking(ranking: str, value: Column) -> Column:
        return coalesce(F.sum(when(col("ranking") == ranking, value)), lit(0))

    last_rank = col("last_place")
    discounted_gain = col("gain") * (
        cumulative_discount(last_rank) - cumulative_discount(last_rank - col("n"))
    )
    dcg, ideal_dcg = col("dcg"), col("ideal_dcg")
    return (
        get_top_n_per_group(ties, ranking_keys, [level_desc], cutoff)
        .withColumn(
            "last_place",
            F.sum("n").over(Window.partitionBy(*ranking_keys).orderBy(level_desc)),
        )
        .groupBy(*group_keys)
        .agg(
            sum_for_ranking("all", col("n")).alias("n_rows"),
            sum_for_ranking("model", discounted_gain).alias("dcg"),
            sum_for_ranking("ideal", discounted_gain).alias("ideal_dcg"),
        )
        .withColumn(
            "ndcg", when(ideal_dcg > 0, least(dcg / ideal_dcg, lit(1.0))).otherwise(0.0)
        )
    )


def compare_models(rows: DataFrame, models: Iterable[Scorer]) -> DataFrame:
    """Compute each model's mean score, overall NDCG and mean per-reader NDCG.

    Models are loaded and scored in batches, so any number of them can be compared.
    """
    models = iter(models)
    batches = iter(lambda: list(islice(models, MODELS_AT_ONCE)), [])
    reports = [row for batch in batches for row in _compare_model_batch(rows, batch)]
    return create_small_dataframe(
        rows.sparkSession,
        reports,
        "model string, mean_score double, ndcg double, mean_reader_ndcg double",
    )


def evaluate_submissions(
    recommendations: DataFrame,
    submissions: Sequence[str],
    labels: DataFrame,
    cutoff: int = NDCG_CUTOFF,
) -> DataFrame:
    """Compute NDCG at ``cutoff`` per ``submission`` and labelled reader, including readers with no recommendations.

    A page's gain is its highest ``relevance`` for the reader. A page recommended more than once counts only at its
    best rank.
    """
    keys = ["user_id", "page_id"]
    gains = (
        labels.dropna(subset=keys).groupBy(*keys).agg(F.max("relevance").alias("gain"))
    )
    dcg = F.sum(col("gain") / log2(col("place") + 1))
    ideal_ranking = get_top_n_per_group(
        gains, ["user_id"], [*nulls_last(-col("gain")), col("page_id")], cutoff
    )
    ideal_dcg = ideal_ranking.groupBy("user_id").agg(dcg.alias("ideal_dcg"))
    submission_dcg = (
        recommendations.where(col("place") <= cutoff)
        .groupBy("submission", "user_id", "page_id")
        .agg(F.min("place").alias("place"))
        .join(gains, keys, "left")
        .groupBy("submission", "user_id")
        .agg(
            count("*").cast("int").alias("n_listed"),
            count("gain").cast("int").alias("n_relevant"),
            dcg.alias("dcg"),
        )
    )
    expected_pairs = ideal_dcg.withColumn("submission", explode(lit(list(submissions))))
    results = expected_pairs.join(submission_dcg, ["submission", "user_id"], "left")
    ndcg_score = least(coalesce(try_divide("dcg", "ideal_dcg"), lit(0.0)), lit(1.0))
    return results.fillna(0).select(
        *submission_dcg.columns, "ideal_dcg", ndcg_score.alias("ndcg")
    )


def compute_hit_flags(reads: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Flag whether any of each reader's ground-truth reads was recommended, without collecting pages into arrays."""
    flagged = recommendations.select("user_id", "page_id", lit(True).alias("hit"))
    return (
        reads.join(flagged, ["user_id", "page_id"], "left")
        .groupBy("user_id")
        .agg((count("hit") > 0).alias("hit"))
    )


def compute_hit_details(reads: DataFrame, recommendations: DataFrame) -> DataFrame:
    """For each reader in ``reads``, return the ground-truth pages, ranked recommendations and whether they overlap."""
    recommendation_lists = recommendations.groupBy("user_id").agg(
        collect_in_rank_order("page_id").alias("pages"),
        bool_or("cold_start").alias("cold_start"),
    )
    recommended = coalesce("pages", array())
    return (
        collect_ground_truth(reads)
        .join(recommendation_lists, "user_id", "left")
        .select(
            "user_id",
            "true_pages",
            recommended.alias("recommended_pages"),
            coalesce("cold_start", lit(False)).alias("cold_start"),
            arrays_overlap("true_pages", recommended).alias("hit"),
        )
    )


def hit_rate(details: DataFrame) -> DataFrame:
    """Return one row with the reader count, ``hit`` count and hit rate, which is 0 if there are no readers."""
    return details.agg(*_build_hit_aggregates("hit"))


def compute_hit_rates(
    holdout: DataFrame, baselines: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the hit rate of each named baseline. A baseline without a ``user_id`` column applies to all readers."""
    reads = get_ground_truth_reads(holdout)
    for name, pages in baselines.items():
        join_keys = [key for key in ("user_id", "page_id") if key in pages.columns]
        reads = join_lookup(
            reads, pages.select(*join_keys, lit(True).alias(name)), join_keys
        )
    reader_hits = reads.groupBy("user_id").agg(
        *(bool_or(name).alias(name) for name in baselines)
    )
    rates = array(
        *(
            struct(lit(name).alias("baseline"), *_build_hit_aggregates(name))
            for name in baselines
        )
    )
    return reader_hits.agg(rates.alias("rates")).select(inline("rates"))


@scratch_scope()
def _compare_model_batch(rows: DataFrame, models: Sequence[Scorer]) -> list[Row]:
    versions = [model.version for model in models]
    scores = rows.select(
        "user_id",
        "target",
        *(model.score_of(rows).alias(model.version) for model in models)
    )
    scored = materialize(scores, "model-scores").unpivot(
        ["user_id", "target"], versions, "model", "score"
    )
    metrics = (
        scored.groupBy("model").agg(avg("score").alias("mean_score")),
        ndcg(scored, ["model"]).select("model", "ndcg"),
        ndcg(scored, ["model", "user_id"])
        .groupBy("model")
        .agg(avg("ndcg").alias("mean_reader_ndcg")),
    )
    report = create_small_dataframe(
        rows.sparkSession, [(version,) for version in versions], "model string"
    )
    for metric in metrics:
        report = report.join(broadcast(metric), "model", "left")
    return report.fillna({"ndcg": 0.0}).collect()


def _build_hit_aggregates(hit_column: str) -> list[Column]:
    n_readers = count("*")
    n_hits = count_if(hit_column)
    rate = coalesce(try_divide(n_hits, n_readers), lit(0.0))
    return [
        n_readers.alias("total_readers"),
        n_hits.alias("hits"),
        rate.alias("hit_rate"),
    ]
