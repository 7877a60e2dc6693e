"""L2-normalised TF-IDF vectors for articles, in long format with one row per article and term."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    length,
    lit,
    log,
    regexp_extract_all,
    sqrt,
    when,
)

from nextread.functions.text import build_bigrams
from nextread.operators.ordering import get_top_n
from nextread.operators.words import lemmatize_articles, keywords
from nextread.sources.scratch import materialize

MIN_TERM_LENGTH = 2
WORD_VOCABULARY_SIZE = 5_000
NGRAM_VOCABULARY_SIZE = 1_000
# Document frequency bounds for keywords and bigrams: minimum article count and maximum fraction of articles.
NGRAM_MIN_DOC_COUNT = 5
NGRAM_MAX_DOC_FRACTION = 0.95


def compute_tfidf(
    terms: DataFrame,
    vocabulary_size: int,
    min_doc_count: int = 1,
    max_doc_fraction: float = 1.0,
) -> DataFrame:
    """Compute TF-IDF for the most frequent terms: zero-based ``term_no``, ``term_count`` and ``weight`` per article.

    ``terms`` has one (``page_id``, ``term``) row per occurrence, and a row with a null term for each article
    with no terms. Unlike MLlib's vectoriser, this breaks ties at the vocabulary cutoff by term, so the
    result does not depend on partitioning. ``vocabulary_size`` bounds the size of the broadcast.
    """
    term_counts = materialize(
        terms.groupBy("page_id", "term").agg(
            count("*").cast("int").alias("term_count")
        ),
        "terms",
    )
    n_articles = term_counts.agg(count_distinct("page_id")).scalar()
    doc_frequency = col("holders")
    eligible_terms = (
        term_counts.where("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("term_count").alias("occurrences"), count("*").alias("holders"))
        .withColumn("n_articles", n_articles)
        .where(
            doc_frequency.between(
                min_doc_count, col("n_articles") * Decimal(str(max_doc_fraction))
            )
        )
    )
    vocabulary = get_top_n(
        eligible_terms, [-col("occurrences"), col("term")], vocabulary_size
    ).select(
        "term",
        (col("place") - 1).alias("term_no"),
        (1 + log((1 + col("n_articles")) / (1 + doc_frequency))).alias("idf"),
    )
    tfidf = col("term_count") * col("idf")
    # Sum in term order so that articles with the same terms get identical floating-point weights.
    article_window = Window.partitionBy("page_id").orderBy("term_no")
    l2_norm = sqrt(
        F.sum(tfidf * tfidf).over(
            article_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
    )
    return term_counts.join(broadcast(vocabulary), "term").select(
        "page_id", "term", "term_no", "term_count", (tfidf / l2_norm).alias("weight")
    )


def compute_word_tfidf(
    articles: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    vocabulary_size: int = WORD_VOCABULARY_SIZE,
) -> DataFrame:
    """Compute TF-IDF over the lemmatised article text."""
    term = when(length("word") >= MIN_TERM_LENGTH, col("word"))
    return compute_tfidf(
        lemmatize_articles(articles, stop_words, lemmas).select(
            "page_id", term.alias("term")
        ),
        vocabulary_size,
    )


def compute_ngram_tfidf(
    articles: DataFrame,
    stop_words: DataFrame,
    vocabulary_size: int = NGRAM_VOCABULARY_SIZE,
) -> DataFrame:
    """Compute TF-IDF over keywords (split on hyphens) and their bigrams, filtered by document frequency."""
    unigrams = regexp_extract_all(
        array_join("keywords", "-"), lit(f"[^-]{{{MIN_TERM_LENGTH},}}"), 0
    )
    terms = (
        keywords(articles, stop_words)
        .select("page_id", unigrams.alias("pieces"))
        .select(
            "page_id",
            explode_outer(concat("pieces", build_bigrams(col("pieces")))).alias("term"),
        )
    )
    return compute_tfidf(
        terms, vocabulary_size, NGRAM_MIN_DOC_COUNT, NGRAM_MAX_DOC_FRACTION
    )
