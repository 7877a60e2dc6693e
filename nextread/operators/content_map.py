"""Article content embeddings: principal components, a 2D content map and its regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from nextread.models.components import principal_coordinates
from nextread.operators.articles import deduplicate_articles
from nextread.operators.statistics import compute_exact_quantiles
from nextread.operators.tfidf import compute_ngram_tfidf, compute_word_tfidf
from nextread.operators.words import get_top_headline_words

N_COMPONENTS = 50
OUTLIER_FRACTION = 0.1
REGION_WORDS = 20


def compute_content_components(
    articles: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    n_components: int = N_COMPONENTS,
) -> DataFrame:
    """Compute each article's principal ``components`` from the TF-IDF of its lemmatized words."""
    return principal_coordinates(
        compute_word_tfidf(articles, stop_words, lemmas),
        deduplicate_articles(articles),
        n_components,
    )


def compute_map_coordinates(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each article's ``x`` and ``y``: the first two principal components of its unigram and bigram TF-IDF."""
    points = principal_coordinates(
        compute_ngram_tfidf(articles, stop_words), deduplicate_articles(articles), 2
    )
    return points.select(
        "page_id", get("components", 0).alias("x"), get("components", 1).alias("y")
    )


def lower_edge(coordinates: DataFrame, fraction: float = OUTLIER_FRACTION) -> Column:
    """Return a predicate that selects the given fraction of articles with the lowest ``y``."""
    (y_threshold,) = compute_exact_quantiles(coordinates, ["y"], [fraction])["y"]
    return col("y") <= lit(y_threshold)


def get_top_words_in_region(
    coordinates: DataFrame,
    region: Column,
    articles: DataFrame,
    stop_words: DataFrame,
    limit: int = REGION_WORDS,
) -> DataFrame:
    """Return the most frequent headline words in a map region, as a summary of its topic."""
    region_pages = coordinates.where(region).select(col("page_id").alias("page"))
    return get_top_headline_words(
        articles.join(region_pages, "page", "left_semi"), stop_words, limit
    )
