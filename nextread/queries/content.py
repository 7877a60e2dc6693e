"""Article content queries: keywords, TF-IDF vectors, principal components, the 2D content map and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col

from nextread.models.clustering import assign_clusters, sweep_cluster_counts
from nextread.operators.content_map import (
    compute_content_components,
    lower_edge,
    compute_map_coordinates,
    get_top_words_in_region,
)
from nextread.operators.popularity import MOST_READ_LIMIT, get_most_viewed
from nextread.operators.tfidf import compute_ngram_tfidf, compute_word_tfidf
from nextread.operators.words import (
    build_cleaned_text,
    get_top_headline_words,
    extract_key_phrases,
    keywords,
    clean_text_fields,
)
from nextread.sources.scratch import materialize
from nextread.sources.tables import read_table


def clean_article_text(spark: SparkSession, data_root: str) -> DataFrame:
    """Lowercase and lemmatize each article's full text, removing accents, digits and stop words."""
    return build_cleaned_text(
        *_read_articles_and_stop_words(spark, data_root),
        read_table(spark, data_root, "word_lemmas")
    )


def clean_article_fields(spark: SparkSession, data_root: str) -> DataFrame:
    """Normalize the title, caption and body separately, keeping accents and all words."""
    return clean_text_fields(read_table(spark, data_root, "articles"))


def article_keywords(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each article's distinct content words, excluding URLs, addresses and site-specific stop words."""
    return keywords(*_read_articles_and_stop_words(spark, data_root))


def top_words(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the 100 most frequent content words in headlines and captions."""
    return get_top_headline_words(*_read_articles_and_stop_words(spark, data_root))


def article_key_phrase(spark: SparkSession, data_root: str) -> DataFrame:
    """Extract the top key phrase from each article's body, scored by word degree and frequency (RAKE)."""
    return extract_key_phrases(*_read_articles_and_stop_words(spark, data_root))


def tfidf_words(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute an L2-normalized TF-IDF vector per article over the 5,000 most frequent words."""
    return compute_word_tfidf(
        *_read_articles_and_stop_words(spark, data_root),
        read_table(spark, data_root, "word_lemmas")
    ).drop("term_no")


def tfidf_word_pairs(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute an L2-normalized TF-IDF vector per article over 1,000 keyword unigrams and bigrams."""
    return compute_ngram_tfidf(*_read_articles_and_stop_words(spark, data_root)).drop(
        "term_no"
    )


def article_components(spark: SparkSession, data_root: str) -> DataFrame:
    """Reduce each article's TF-IDF vector to 50 principal components."""
    return compute_content_components(
        *_read_articles_and_stop_words(spark, data_root),
        read_table(spark, data_root, "word_lemmas")
    )


def article_map(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each article's coordinates on the 2D content map, flagging the ten most viewed."""
    popular_df = get_most_viewed(
        read_table(spark, data_root, "page_views"), "page_id", MOST_READ_LIMIT
    )
    joined_df = compute_map_coordinates(
        *_read_articles_and_stop_words(spark, data_root)
    ).join(broadcast(popular_df), "page_id", "left")
    return joined_df.select(
        "page_id", "x", "y", col("place").isNotNull().alias("is_popular")
    )


def map_region_words(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the 20 most frequent headline and caption words in the bottom 10% of the content map."""
    text_inputs = _read_articles_and_stop_words(spark, data_root)
    coordinates_df = materialize(compute_map_coordinates(*text_inputs), "map")
    return get_top_words_in_region(
        coordinates_df, lower_edge(coordinates_df), *text_inputs
    )


def map_clusters(spark: SparkSession, data_root: str) -> DataFrame:
    """Group the content map's points into five clusters, for colouring the map."""
    points_df = compute_map_coordinates(
        *_read_articles_and_stop_words(spark, data_root)
    ).withColumn("components", array("x", "y"))
    return assign_clusters(points_df).drop("components")


def cluster_count_sweep(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute inertia and silhouette scores for two to ten content clusters, to help choose the number of topics."""
    return sweep_cluster_counts(article_components(spark, data_root))


def cluster_articles(spark: SparkSession, data_root: str) -> DataFrame:
    """Assign each article to one of five content clusters and include the cluster size."""
    clustered_df = assign_clusters(article_components(spark, data_root))
    return clustered_df.select("page_id", "cluster_no", "cluster_size", "components")


def _read_articles_and_stop_words(
    spark: SparkSession, data_root: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_root, "articles"), read_table(
        spark, data_root, "stop_words"
    )
