"""Test tokenization, TF-IDF, PCA and clustering against plain Python and NumPy reference implementations."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from nextread.models.clustering import assign_clusters, sweep_cluster_counts
from nextread.operators.words import keywords, strip_stop_word_accents
from nextread.queries import content
from nextread.queries.profiling_sql import MOST_READ_ARTICLES_SQL
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.tables import read_table
from tests.awkward_tables import read_table_rows
from tests.support import (
    assert_same_rows,
    rows_of,
    run_queries,
    run_duckdb_query,
    to_sorted_tuples,
)


def normalize_text(text: str) -> str:
    return (
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().lower()
    )


def reference_words(data_root: str) -> dict[str, list[str]]:
    stop_words = {
        row["word"]
        for row in read_table_rows(data_root, "stop_words")
        if row["word_list"] == "base"
    }
    lemmas = {
        row["word"]: row["lemma"] for row in read_table_rows(data_root, "word_lemmas")
    }
    words_by_page = {}
    for article in read_table_rows(data_root, "articles"):
        text = normalize_text(
            " ".join(article[name] or "" for name in ("title", "caption", "body"))
        )
        tokens = re.sub(r"\d", "", re.sub(r"\W", " ", text)).split()
        words_by_page[article["page"]] = [
            lemmas.get(word, word) for word in tokens if word not in stop_words
        ]
    return words_by_page


def reference_keywords(
    data_root: str, fields=("title", "caption", "body")
) -> dict[str, list[str]]:
    stop_words = {row["word"] for row in read_table_rows(data_root, "stop_words")}
    keywords_by_page = {}
    for article in read_table_rows(data_root, "articles"):
        parts = [article[name] for name in fields]
        text = re.sub(
            r"\S+@\S+",
            "",
            re.sub(
                r"http\S+|www.\S+",
                "",
                "" if None in parts else normalize_text(" ".join(parts)),
            ),
        )
        tokens = re.sub(r"\d", "", re.sub(r"[^\w-]", " ", text)).split()
        keywords_by_page[article["page"]] = list(
            dict.fromkeys(w for w in tokens if len(w) >= 3 and w not in stop_words)
        )
    return keywords_by_page


def reference_tfidf(
    documents: dict[str, list[str]],
    vocab_size: int,
    min_df: int = 1,
    max_df: float = 1.0,
) -> list[dict]:
    doc_freq = Counter(term for terms in documents.values() for term in set(terms))
    corpus_freq = Counter(term for terms in documents.values() for term in terms)
    eligible = [
        term for term in doc_freq if min_df <= doc_freq[term] <= max_df * len(documents)
    ]
    vocabulary = set(
        sorted(eligible, key=lambda term: (-corpus_freq[term], term))[:vocab_size]
    )
    rows = []
    for page, terms in documents.items():
        counts = Counter(term for term in terms if term in vocabulary)
        tfidf = {
            term: n * (1 + math.log((1 + len(documents)) / (1 + doc_freq[term])))
            for term, n in counts.items()
        }
        l2_norm = math.hypot(*tfidf.values())
        rows += [
            {
                "page_id": page,
                "term": t,
                "term_count": counts[t],
                "weight": tfidf[t] / l2_norm,
            }
            for t in tfidf
        ]
    return rows


def word_vectors(data_root: str) -> list[dict]:
    documents = {
        page: [word for word in words if len(word) > 1]
        for page, words in reference_words(data_root).items()
    }
    return reference_tfidf(documents, 5_000)


def pair_vectors(data_root: str) -> list[dict]:
    documents = {}
    for page, words in reference_keywords(data_root).items():
        unigrams = [
            token for word in words for token in word.split("-") if len(token) > 1
        ]
        documents[page] = unigrams + [" ".join(bigram) for bigram in pairwise(unigrams)]
    return reference_tfidf(documents, 1_000, 5, 0.95)


def most_common(word_lists, limit: int) -> list[tuple]:
    counts = Counter(word for words in word_lists for word in words)
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:limit]
    return [(rank, *item) for rank, item in enumerate(ranked, start=1)]


def assert_matches_pca(
    points: dict[str, list[float]],
    weights: list[dict],
    data_root: str,
    n_components: int,
) -> None:
    pages = sorted(
        {article["page"] for article in read_table_rows(data_root, "articles")}
    )
    assert sorted(points) == pages
    if not pages:
        return
    term_index = {term: i for i, term in enumerate({row["term"] for row in weights})}
    vectors = {page: np.zeros(len(term_index)) for page in pages}
    for row in weights:
        vectors[row["page_id"]][term_index[row["term"]]] = row["weight"]
    centred = np.array(list(vectors.values())) - np.mean(list(vectors.values()), axis=0)
    projected = np.array([points[page] for page in pages])
    eigenvalues = np.linalg.eigvalsh(centred @ centred.T)[::-1][:n_components] / len(
        pages
    )
    variances = projected.var(axis=0)

    assert (
        projected.shape[1] == n_components
        and np.abs(projected.mean(axis=0)).max() < 1e-9
    )
    assert np.all(np.diff(variances) < 1e-12)
    assert 0.995 * eigenvalues[0] < variances[0] < eigenvalues[0] + 1e-9
    assert 0.98 * eigenvalues.sum() < variances.sum() < eigenvalues.sum() + 1e-9
    principal_axes = np.linalg.lstsq(centred, projected)[0]
    np.testing.assert_allclose(centred @ principal_axes, projected, atol=1e-8)
    assert np.linalg.norm(principal_axes, 2) < 1 + 1e-6
    point_by_vector = {}
    assert all(
        point_by_vector.setdefault(vectors[page].tobytes(), points[page])
        == points[page]
        for page in pages
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def test_cleaned_text_matches_reference(spark, data_root):
    expected = sorted(
        (page, " ".join(words), len(words))
        for page, words in reference_words(data_root).items()
    )
    assert to_sorted_tuples(content.clean_article_text(spark, data_root)) == expected


def test_accented_stop_words_match_only_after_stripping_accents(spark, awkward_root):
    articles = read_table(spark, awkward_root, "articles")
    stop_words = read_table(spark, awkward_root, "stop_words")
    contains_stop_word = "array_contains(keywords, 'nao')"
    assert keywords(articles, stop_words).where(contains_stop_word).count() > 0
    assert (
        keywords(articles, strip_stop_word_accents(stop_words))
        .where(contains_stop_word)
        .count()
        == 0
    )


def test_keywords_and_top_words_match_reference(spark, data_root):
    assert to_sorted_tuples(content.article_keywords(spark, data_root)) == sorted(
        reference_keywords(data_root).items()
    )
    headline_keywords = reference_keywords(data_root, ("title", "caption"))
    assert to_sorted_tuples(content.top_words(spark, data_root)) == most_common(
        headline_keywords.values(), 100
    )


@pytest.mark.parametrize(
    "query",
    [content.clean_article_text, content.article_keywords, content.article_key_phrase],
)
def test_output_is_unchanged_when_stop_words_exceed_inline_limit(
    spark, awkward_root, monkeypatch, query
):
    expected = rows_of(query(spark, awkward_root))
    monkeypatch.setattr("nextread.operators.words.MAX_INLINE_STOP_WORDS", 1)
    assert_same_rows(query(spark, awkward_root), expected)


@pytest.mark.parametrize("root", ["medium_root", "awkward_root", "empty_root"])
def test_unigram_tfidf_and_pca_match_reference(spark, request, root):
    data_root = request.getfixturevalue(root)
    vectors, components = run_queries(
        spark, data_root, content.tfidf_words, content.article_components
    )
    expected_weights = word_vectors(data_root)
    assert_same_rows(vectors, expected_weights)
    assert_matches_pca(
        dict(to_sorted_tuples(components)), expected_weights, data_root, 50
    )


@pytest.mark.parametrize("root", ["medium_root", "awkward_root", "empty_root"])
def test_bigram_tfidf_article_map_and_region_top_words_match_reference(
    spark, request, root
):
    data_root = request.getfixturevalue(root)
    queries = content.tfidf_word_pairs, content.article_map, content.map_region_words
    vectors, positions, region_top_words = run_queries(spark, data_root, *queries)
    expected_weights = pair_vectors(data_root)
    assert_same_rows(vectors, expected_weights)

    position_rows = to_sorted_tuples(positions)
    points = {page: [x, y] for page, x, y, _ in position_rows}
    assert_matches_pca(points, expected_weights, data_root, 2)
    most_read = {
        row["page_id"] for row in run_duckdb_query(data_root, MOST_READ_ARTICLES_SQL)
    }
    assert {
        page for page, _, _, is_popular in position_rows if is_popular
    } == most_read & set(points)

    y_threshold = np.quantile([y for _, y in points.values()] or [0], 0.1)
    headline_keywords = reference_keywords(data_root, ("title", "caption"))
    expected = most_common(
        (
            headline_keywords[page]
            for page, (_, y) in points.items()
            if y <= y_threshold
        ),
        20,
    )
    assert to_sorted_tuples(region_top_words) == expected


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    inertias = []
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), k, replace=False
        )
        for _ in range(40):
            labels = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(
                axis=1
            )
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def test_clusters_and_sweep_match_best_of_twenty_kmeans_runs(spark, medium_root):
    rows, sweep = map(
        rows_of,
        run_queries(
            spark, medium_root, content.cluster_articles, content.cluster_count_sweep
        ),
    )
    points = np.array([row["components"] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    assert [row["cluster_size"] for row in rows] == np.bincount(labels, minlength=5)[
        labels
    ].tolist()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.mean(squared_distances(points, centroids).argmin(axis=1) == labels) >= 0.99
    )

    inertias = {row["k"]: row["inertia"] for row in sweep}
    assert inertias[5] == pytest.approx(
        ((points - centroids[labels]) ** 2).sum(), rel=0.001
    )
    assert all(
        inertias[k] < 1.01 * best_kmeans_inertia(points, k) for k in range(2, 11)
    )
    assert max(sweep, key=lambda row: row["silhouette"])["k"] == 5


def test_pca_raises_when_not_converged(spark, medium_root, monkeypatch):
    monkeypatch.setattr("nextread.models.components.MAX_SCANS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        content.article_components(spark, medium_root)


def test_map_points_are_assigned_to_nearest_centroid(spark, awkward_root):
    rows = to_sorted_tuples(content.map_clusters(spark, awkward_root))
    assert [page for page, *_ in rows] == sorted(reference_words(awkward_root))
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert np.array_equal(squared_distances(points, centroids).argmin(axis=1), labels)


def test_sweep_covers_two_to_ten_clusters(spark, small_root):
    sweep = to_sorted_tuples(content.cluster_count_sweep(spark, small_root))
    assert [k for k, *_ in sweep] == list(range(2, 11))
    for k, n_articles, sizes, inertia, silhouette in sweep:
        assert (
            len(sizes) == k and min(sizes) > 0 and sizes == sorted(sizes, reverse=True)
        )
        assert sum(sizes) == n_articles == len(reference_words(small_root))
        assert 0 < inertia < n_articles and -1 <= silhouette <= 1


def test_sweep_inertia_and_silhouette_match_reference(spark):
    rng = np.random.default_rng(2)
    labels = np.repeat([0, 1, 2], [30, 12, 1])
    points = rng.normal(size=(len(labels), 3)) + 200 * np.eye(3)[labels]
    df = create_small_dataframe(
        spark, [(point.tolist(),) for point in points], "components array<double>"
    )
    ((_, _, sizes, inertia, silhouette),) = to_sorted_tuples(
        sweep_cluster_counts(df, [3])
    )

    distances = squared_distances(points, points)
    silhouette_scores = []
    for row, label in zip(distances[:-1], labels[:-1], strict=True):
        intra_distance = row[labels == label].sum() / ((labels == label).sum() - 1)
        inter_distance = min(
            row[labels == other_label].mean() for other_label in {0, 1, 2} - {label}
        )
        silhouette_scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
        )
    assert sizes == [30, 12, 1]
    assert inertia == pytest.approx(
        sum(points[labels == c].var(axis=0).sum() * sizes[c] for c in range(3))
    )
    assert silhouette == pytest.approx(sum(silhouette_scores) / len(points))


@pytest.mark.parametrize("n_distinct", [0, 1, 4])
def test_cluster_count_is_capped_at_distinct_point_count(spark, n_distinct):
    rows = [
        ([0.1 * i**3, 0.7],)
        for i in range(n_distinct)
        for _ in range(1 + 50 * (i == 0))
    ]
    df = create_small_dataframe(spark, rows, "components array<double>")
    assert assign_clusters(df).select("cluster_no").distinct().count() == n_distinct
    sweep = to_sorted_tuples(sweep_cluster_counts(df))
    assert [(k, len(sizes)) for k, _, sizes, _, _ in sweep] == [
        (k, k) for k in range(2, n_distinct + 1)
    ]
