"""Check the scans and shuffles in physical plans, since they determine query cost on large tables."""

import re

import pytest

from nextread.columns import ENGAGEMENT_METRICS
from nextread.operators.histories import build_typed_reads
from nextread.operators.holdout import get_ground_truth_reads
from nextread.operators.interests import get_publication_gaps
from nextread.operators.metrics import compute_hit_flags, hit_rate
from nextread.operators.selection import compute_pairwise_correlations
from nextread.queries import content, engagement, ingest, prediction, profiling
from nextread.queries.upstream import build_feature_plan
from nextread.sources.tables import read_table
from tests.support import final_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (ingest.landing_file_report, 0),
        (engagement.reading_sequence, 1),
        (engagement.reader_aggregates, 1),
        (content.clean_article_text, 1),
        (content.article_key_phrase, 1),
        (profiling.approx_most_read, 1),
    ],
)
def test_query_reuses_partitioning_across_steps(spark, small_root, query, n_shuffles):
    assert count_shuffles(final_plan(query(spark, small_root))) == n_shuffles


def test_histories_are_split_once_and_exploded_without_window(spark, small_root):
    plan = final_plan(
        build_typed_reads(read_table(spark, small_root, "reader_histories"))
    )
    assert (count_shuffles(plan), plan.count("split(history#")) == (1, 1)
    assert "Window" not in plan and "timestamp_history_new" not in plan


def test_exploded_reads_are_never_broadcast(spark, small_root):
    reads = build_feature_plan(spark, small_root).article_reads()
    for matched_df in (
        reads.where("in_catalogue").select("user_id", "theme_main"),
        get_publication_gaps(reads),
    ):
        assert "LeftOuter, BuildRight" in final_plan(matched_df)


def test_filters_and_projections_are_pushed_down(spark, small_root):
    daily_plan = final_plan(profiling.views_per_day(spark, small_root))
    assert (
        "PushedFilters: [IsNotNull(viewed_at)], ReadSchema: struct<view_id:bigint,viewed_at:timestamp>"
        in daily_plan
    )
    unread_plan = final_plan(
        prediction.unread_articles_for_reader(spark, small_root, "someone")
    )
    assert (
        "ReadSchema: struct<page:string>" in unread_plan and "body" not in unread_plan
    )


def test_hit_rate_avoids_collect_aggregates(spark, small_root):
    reads = get_ground_truth_reads(read_table(spark, small_root, "holdout_reads"))
    recommendations = read_table(spark, small_root, "page_views")
    assert "collect_" not in final_plan(
        hit_rate(compute_hit_flags(reads, recommendations))
    )


def test_correlations_do_not_explode_or_expand_rows(spark, small_root):
    plan = final_plan(
        compute_pairwise_correlations(
            read_table(spark, small_root, "page_views"), ENGAGEMENT_METRICS
        )
    )
    assert "Generate" not in plan and "Expand" not in plan
