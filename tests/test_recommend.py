"""Check that segment-based recommendations match brute-force scoring of every reader-article pair."""

import random
from collections import Counter
from datetime import datetime

import pytest

from nextread.columns import ARTICLE_INPUTS, READER_INPUTS, MissingColumnsError
from nextread.models.trees import CONSTANT_MODEL, Ensemble, Node
from nextread.operators.articles import deduplicate_articles
from nextread.operators.recommend import SHORT_LIST_THRESHOLD, Recommender
from nextread.operators.responses import (
    build_response_headers,
    response_lines,
    build_response_summaries,
)
from nextread.operators.serving import build_reader_features
from nextread.operators.training_sets import TRAIN
from nextread.operators.unread import get_unread_pairs
from nextread.plans.prediction import load_candidates
from nextread.queries.upstream import with_set
from nextread.sources.schemas import REC_REQUESTS
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import read_table
from tests.awkward_tables import random_tree, read_table_rows
from tests.support import to_sorted_tuples

RNG = random.Random(11)
MODEL = Ensemble([[Node(*node) for node in random_tree(RNG)] for _ in range(6)], "7")


def random_inputs(feature_names) -> dict:
    """Generate a value for each feature: null, a random float or one of the model's split thresholds."""
    return {
        name: RNG.choice([None, RNG.random(), *MODEL.thresholds(name)])
        for name in feature_names
    }


READERS = {f"reader-{number}": random_inputs(READER_INPUTS) for number in range(25)}
PAGES = {f"page-{number}": random_inputs(ARTICLE_INPUTS) for number in range(2_500)}


def predict_tree(tree, features: dict) -> float:
    node = tree[0]
    while node.feature:
        value = features[node.feature]
        goes_left = node.null_left if value is None else value <= node.threshold
        node = tree[node.left_node if goes_left else node.right_node]
    return node.leaf_value


def expected_recommendations(
    max_results: int, min_score: float, read_pairs: set = frozenset()
) -> list[tuple]:
    rows = []
    for reader, reader_features in READERS.items():
        scored = [
            (
                -sum(
                    predict_tree(tree, reader_features | page_features)
                    for tree in MODEL.trees
                ),
                page,
            )
            for page, page_features in PAGES.items()
        ]
        ranked = [
            (page, -neg_score)
            for neg_score, page in sorted(scored)
            if -neg_score >= min_score and (reader, page) not in read_pairs
        ]
        rows += [
            (reader, rank, *entry)
            for rank, entry in enumerate(ranked[:max_results], start=1)
        ]
    return sorted(rows)


@pytest.fixture(scope="module")
def sides(spark):
    def make_feature_df(key: str, features_by_id: dict, feature_names):
        schema = ", ".join(
            [f"{key} string", *(f"{name} double" for name in feature_names)]
        )
        return create_small_dataframe(
            spark,
            [
                (entity_id, *features.values())
                for entity_id, features in features_by_id.items()
            ],
            schema,
        )

    metadata_exprs = (
        "'t' AS title",
        "'u' AS url",
        "timestamp_seconds(nullif(length(page_id), 6)) AS issued_at",
    )
    return make_feature_df("user_id", READERS, READER_INPUTS), make_feature_df(
        "page_id", PAGES, ARTICLE_INPUTS
    ).selectExpr("*", *metadata_exprs)


@pytest.fixture(scope="module")
def recommender(sides):
    return Recommender(*sides, MODEL)


@pytest.mark.parametrize(
    ("length", "min_score"), [(5, 15.0), (1_500, -100.0), (3, 27.0), (0, 0.0)]
)
def test_top_k_recommendations_match_brute_force(recommender, sides, length, min_score):
    recommendations = recommender.recommend(
        sides[0].select("user_id"), length, min_score
    )
    assert to_sorted_tuples(
        recommendations, "user_id", "place", "page_id", "score"
    ) == expected_recommendations(length, min_score)


@pytest.mark.parametrize("most_reads", [40, 2_500])
def test_excludes_read_articles_regardless_of_history_size(
    spark, recommender, most_reads
):
    read_probability = {reader: RNG.choice([0, 0.5, 0.999, 1]) for reader in READERS}
    read_pairs = {
        (reader, page)
        for reader, _, page, _ in expected_recommendations(most_reads, -100.0)
        if RNG.random() < read_probability[reader]
    }
    reads = create_small_dataframe(
        spark,
        [*read_pairs, *list(read_pairs)[:50], ("stranger", "page-1")],
        "user_id string, page_id string",
    )
    assert to_sorted_tuples(
        recommender.recommend_unread(reads, 5, 10.0)
    ) == expected_recommendations(5, 10.0, read_pairs)


@pytest.fixture
def emitted(monkeypatch) -> Counter:
    """Count the rows emitted by the scoring tasks for each segment."""
    counts = Counter()
    original_method = Recommender.contenders

    def counting_wrapper(self, segment_limits):
        counts.update(
            dict(
                original_method(self, segment_limits)
                .groupBy("segment")
                .count()
                .collect()
            )
        )
        return original_method(self, segment_limits)

    monkeypatch.setattr(Recommender, "contenders", counting_wrapper)
    return counts


def test_large_request_increases_candidate_limit_only_for_its_segment(
    spark, sides, emitted
):
    request_rows = [
        (reader, 2**31 - 1 if reader == "reader-3" else 5, -100.0) for reader in READERS
    ]
    recommender = Recommender(sides[0], sides[1].coalesce(1), MODEL)
    recommendations = recommender.fulfil(
        create_small_dataframe(
            spark, request_rows, "user_id string, max_results int, min_score double"
        )
    )
    expected = [
        row
        for row in expected_recommendations(len(PAGES), -100.0)
        if row[0] == "reader-3" or row[1] <= 5
    ]
    assert (
        to_sorted_tuples(recommendations, "user_id", "place", "page_id", "score")
        == expected
    )
    assert (
        sorted(emitted.values()) == [5] * (len(emitted) - 1) + [len(PAGES)]
        and len(emitted) > 10
    )


def test_long_history_increases_candidate_limit_only_for_its_segment(
    spark, sides, emitted
):
    read_pairs = {("reader-3", page) for page in list(PAGES)[7:]}
    reads = create_small_dataframe(spark, read_pairs, "user_id string, page_id string")
    recommendations = Recommender(
        sides[0], sides[1].coalesce(1), MODEL
    ).recommend_unread(reads, 5, -100.0)
    assert to_sorted_tuples(recommendations) == expected_recommendations(
        5, -100.0, read_pairs
    )
    assert sorted(emitted.values())[:-1] == [SHORT_LIST_THRESHOLD + 5] * (
        len(emitted) - 1
    )


def test_every_request_gets_one_response(spark, sides):
    request_params = [
        ("reader-1", None, None),
        ("reader-1", 2, 0.6),
        ("n" * 64, 2, 99.0),
        ("n" * 63, 2, 0.0),
        (None, 2, 0.0),
    ]
    request_rows = [
        (request_id, datetime(2024, 4, 15), *params)
        for request_id, params in enumerate(request_params)
    ]
    requests = create_small_dataframe(spark, request_rows, REC_REQUESTS).selectExpr(
        "*", "'constant' AS model_version"
    )
    response_items = response_lines(requests, Recommender(*sides, CONSTANT_MODEL))
    responses = build_response_summaries(
        build_response_headers(requests, response_items), response_items
    )
    assert to_sorted_tuples(
        responses, "request_id", "model_version", "cold_start", "page_ids"
    ) == [
        (0, "constant", False, sorted(PAGES)[:5]),
        (1, "constant", False, []),
        (2, "constant", True, ["page-1000", "page-1001"]),
        (3, "constant", False, []),
        (4, "constant", False, []),
    ]


def test_error_lists_missing_input_columns(sides):
    readers, candidates = sides
    with pytest.raises(
        MissingColumnsError, match="article inputs lacks the columns: rel_theme_main"
    ):
        Recommender(readers, candidates.drop("rel_theme_main"), MODEL)
    with pytest.raises(
        MissingColumnsError, match="train set lacks the columns: user_id"
    ):
        build_reader_features(readers.drop("user_id"))


def test_candidates_have_null_metadata_when_article_table_is_missing(
    spark, small_root, caplog
):
    candidates = load_candidates(with_set(spark, small_root, TRAIN))
    assert to_sorted_tuples(
        candidates.select("title", "url", "issued_at").distinct()
    ) == [(None, None, None)]
    assert "without article metadata" in caplog.text


def test_unread_pairs_for_all_or_selected_readers(spark, awkward_root):
    viewed_pairs = {
        (view["user_id"], view["page_id"])
        for view in read_table_rows(awkward_root, "page_views")
    }
    pages = {
        article["page"] for article in read_table_rows(awkward_root, "articles")
    } | set(PAGES)
    views = read_table(spark, awkward_root, "page_views")
    catalogue = deduplicate_articles(
        create_small_dataframe(spark, [(page,) for page in pages], "page string")
    )

    def build_expected_pairs(readers) -> list[tuple]:
        return sorted(
            {(reader, page) for reader in readers for page in pages} - viewed_pairs
        )

    assert to_sorted_tuples(get_unread_pairs(views, catalogue)) == build_expected_pairs(
        {reader for reader, _ in viewed_pairs} - {None}
    )
    selected_readers = create_small_dataframe(
        spark, [("short",), ("stranger",)], "user_id string"
    )
    assert to_sorted_tuples(
        get_unread_pairs(views, catalogue, selected_readers)
    ) == build_expected_pairs(["short", "stranger"])
