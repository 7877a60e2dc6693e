"""Check queries against hand-computed results on small tables. All readers and articles are synthetic."""

from datetime import datetime

import pytest

from nextread.queries import content, engagement, evaluation, prediction, profiling
from tests.awkward_tables import write_tables
from tests.support import run_queries, to_sorted_tuples

NOON = datetime(2024, 3, 1, 12)
# view ID, user ID, user type, history size, page ID, viewed at, clicks, time on page (ms), scroll %, visits, received at
VIEWS = [
    (1, "ana", "member", 9, "a", NOON, 4, 400_000, 50.0, 2, NOON),
    (2, "ana", "member", 8, "b", NOON, 0, 200_001, 30.0, 1, NOON),
    (3, "ana", None, None, "a", NOON, None, None, None, 3, NOON),
    (4, "bo", "visitor", 9, "a", NOON, 1, 600_000, 10.0, 2, NOON),
    (5, None, None, None, "gone", None, 2, 10, None, None, NOON),
]
ARTICLES = [
    (
        "a",
        None,
        "2024-02-01",
        None,
        "A",
        "Red fox and red wine, the big red barn",
        None,
    ),
    ("b", None, "2024-02-03", None, "", "the, and", "caption"),
    ("c", None, None, None, "C", None, None),
]
# A Saturday and a Monday, in epoch milliseconds.
WEEKEND = 1_709_380_800_000
WEEKDAY = 1_709_553_600_000


def history(
    user_id: str,
    user_type: str,
    n_reads: int,
    page_id: str,
    timestamp_ms: int,
    clicks: int,
) -> tuple:
    list_fields = (
        ",".join([str(value)] * n_reads)
        for value in (page_id, timestamp_ms, clicks, 0, 0, 1)
    )
    return user_id, user_type, n_reads, *list_fields, None


def stump(weekday_score: float, weekend_score: float) -> list[tuple]:
    return [
        ("is_weekend", 0.5, True, 1, 2, None),
        *((*[None] * 5, score) for score in (weekday_score, weekend_score)),
    ]


QUERIES = (
    engagement.view_engagement_ratios,
    engagement.composite_cold_start,
    engagement.robust_target_distribution,
    profiling.joined_null_ratios,
    profiling.history_size_examples,
    profiling.history_times_as_text,
    profiling.coview_matrix,
    evaluation.baseline_hit_rates,
    evaluation.compare_model_versions,
    prediction.unread_article_counts,
    prediction.serving_summary,
    content.article_key_phrase,
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    tables = {
        "page_views": VIEWS + VIEWS[:1],
        "articles": ARTICLES + ARTICLES[:1],
        "reader_histories": [
            history("bo", "visitor", 100, "b", WEEKDAY, 0),
            history("ana", "member", 100, "a", WEEKEND, 50),
            ("cy", None, 2, "c", " 1999, junk,0", *[None] * 5),
        ],
        "holdout_reads": [
            (1, "ana", "['a']"),
            (2, "bo", "['gone']"),
            (3, "bo", "[]"),
            (4, "cy", "['c'\n 'b']"),
            (5, "di", None),
        ],
        "ranker_trees": [
            (1, 1, None, stump(3.0, 1.0)),
            (2, 2, "champion", stump(0.0, 4.0)),
            (3, 2, "champion", stump(1.0, 1.0)),
        ],
        "stop_words": [("the", "base"), ("and", "base"), ("red", "news")],
    }
    data_root = write_tables(tmp_path_factory.mktemp("by-hand"), tables)
    outputs = run_queries(spark, data_root, *QUERIES)
    return {
        query.__name__: to_sorted_tuples(rows)
        for query, rows in zip(QUERIES, outputs, strict=True)
    }


def test_engagement_ratios(results):
    assert results["view_engagement_ratios"] == [
        (1, "ana", 4 / 2.00001, 400_000 / 2.00001, 12.5, 1, 300_000.5, 2),
        (2, "ana", 0, 200_001 / 1.00001, 0, 0, 300_000.5, 2),
        (3, "ana", None, None, 0, 0, 300_000.5, 2),
        (4, "bo", 1 / 2.00001, 600_000 / 2.00001, 10, 1, 600_000, 1),
        (5, None, None, None, None, 0, None, None),
    ]


def test_cold_start_flags_first_visit_or_at_most_ten_minutes_of_reading(results):
    assert results["composite_cold_start"] == [
        (1, "ana", 600_001, False),
        (2, "ana", 600_001, True),
        (3, "ana", 600_001, False),
        (4, "bo", 600_000, True),
    ]


def test_robust_scaling_places_two_readers_one_iqr_from_median(results):
    n_views = [1, *[0] * 48, 3]
    assert results["robust_target_distribution"] == [
        (i, pytest.approx(i / 25 - 1), n_views[i]) for i in range(50)
    ]


def test_null_ratios(results):
    n_nulls = {
        "view_id": 0,
        "page_id": 0,
        "received_at": 0,
        "user_type": 2,
        "history_size": 2,
        "scroll_percentage": 2,
    }
    n_nulls |= dict.fromkeys(
        [
            "user_id",
            "viewed_at",
            "number_of_clicks",
            "time_on_page",
            "page_visits_count",
        ],
        1,
    )
    n_nulls |= {"title": 1, "body": 1, "caption": 4}
    assert results["joined_null_ratios"] == sorted(
        (name, n, n / 5) for name, n in n_nulls.items()
    )


def test_history_sizes_and_timestamps(results):
    assert results["history_size_examples"] == [
        (2, 1, "cy", None, "c"),
        (100, 2, "ana", "member", ",".join("a" * 100)),
    ]
    time_range = "1970-01-01 00:00:00", "2024-03-04 12:00:00"
    assert results["history_times_as_text"] == [
        ("ana", ["2024-03-02 12:00:00"] * 100, *time_range),
        ("bo", ["2024-03-04 12:00:00"] * 100, *time_range),
        ("cy", ["1970-01-01 00:00:01", "1970-01-01 00:00:00"], *time_range),
    ]


def test_coview_matrix(results):
    counts = {("a", "a"): 2, ("a", "b"): 1, ("b", "a"): 1, ("b", "b"): 1}
    pages = ("a", "b", "gone")
    assert results["coview_matrix"] == [
        (row, col, counts.get((row, col), 0)) for row in pages for col in pages
    ]


def test_baseline_hit_rates(results):
    assert results["baseline_hit_rates"] == [
        ("most_read", 4, 3, 0.75),
        ("newest", 4, 2, 0.5),
        ("own_history", 4, 2, 0.5),
    ]


def test_model_scoring_engaged_reader_higher_ranks_perfectly(results):
    # Ana's reads (all on a weekend) have target 100 and Bo's have 0. A constant model's NDCG is Ana's test row share.
    inverted, champion, (_, constant_score, ana_share, _) = results[
        "compare_model_versions"
    ]
    assert constant_score == 0.5 and 0.3 < ana_share < 0.7
    assert champion == (
        "2",
        pytest.approx(1 + 4 * ana_share),
        pytest.approx(1),
        pytest.approx(0.5),
    )
    assert inverted == ("1", pytest.approx(3 - 2 * ana_share), 0, pytest.approx(0.5))


def test_unread_articles(results):
    assert results["unread_article_counts"] == [("ana", 2, 1, "c"), ("bo", 1, 2, "b")]


def test_serving_summary(results):
    assert results["serving_summary"] == [("2", 2, 2, 2)]


def test_key_phrase_score_sums_mean_phrase_length_per_word(results):
    top_phrase = "big red barn", pytest.approx(3 + (2 + 2 + 3) / 3 + 3)
    assert results["article_key_phrase"] == [
        ("a", *top_phrase),
        ("b", None, None),
        ("c", None, None),
    ]
