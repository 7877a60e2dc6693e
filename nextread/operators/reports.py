"""Summary reports for the stages of the feature job."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    bround,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from nextread.columns import CATEGORY_COLUMNS
from nextread.session import run_concurrently
from nextread.sources.scratch import create_small_dataframe

# Filter predicate for each stage that has one row per read.
READ_STAGES = {
    "reads": "true",
    "mix": "in_catalogue",
    "gap": "gap_days >= 0",
    "target": "true",
    "final": "in_catalogue",
}
SUMMARY_SCHEMA = "stage string, n_rows bigint, n_readers bigint, n_pages bigint"


def summarize_stages(
    article_reads: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count rows, distinct readers and distinct pages per stage; null where a stage lacks the column.

    Every stage derives from the reads joined to their articles, so one aggregation by reader and one by page
    cover all stages, avoiding a separate shuffle for each stage's table.
    """
    read_counts = {
        stage: count_if(expr(predicate)) for stage, predicate in READ_STAGES.items()
    }
    category_counts = {name: size(collect_set(name)) for name in categories}

    def compute_totals(key: str, stage_counts: Mapping[str, Column]) -> Row:
        per_key = article_reads.groupBy(key).agg(
            *(count.alias(stage) for stage, count in stage_counts.items())
        )
        template = "struct(coalesce(sum(`{0}`), 0) AS n_rows, count_if(`{0}` > 0) AS n_keys) AS `{0}`"
        return per_key.selectExpr(*map(template.format, stage_counts)).first()

    jobs = {
        "readers": partial(compute_totals, "user_id", read_counts | category_counts),
        "pages": partial(compute_totals, "page_id", read_counts),
    }
    reader_totals, page_totals = run_concurrently(
        article_reads.sparkSession, jobs
    ).values()
    summary = [
        ("articles", page_totals["mix"].n_keys, None, page_totals["mix"].n_keys),
        *(
            (stage, *reader_totals[stage], page_totals[stage].n_keys)
            for stage in READ_STAGES
        ),
        *((dimension, *reader_totals[dimension], None) for dimension in categories),
    ]
    return create_small_dataframe(article_reads.sparkSession, summary, SUMMARY_SCHEMA)


def compute_cold_start_shares(
    reads: DataFrame, stage_predicates: Mapping[str, Column]
) -> DataFrame:
    """Compute the count and percentage of cold-start rows for each stage predicate in a single scan."""
    counts = (
        struct(
            lit(stage).alias("stage"),
            count_if(predicate).alias("n_rows"),
            count_if(predicate & col("cold_start")).alias("cold_rows"),
        )
        for stage, predicate in stage_predicates.items()
    )
    percent = bround(try_divide(100 * col("cold_rows"), col("n_rows")), 2)
    return (
        reads.agg(array(*counts).alias("stages"))
        .select(inline("stages"))
        .withColumn("cold_percent", percent)
    )
