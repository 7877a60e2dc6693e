"""Article text processing: cleaning, keyword extraction and key phrase extraction.

Each window partition and collected array covers a single article, so it is no larger than an input row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from nextread.columns import TEXT_FIELDS
from nextread.functions.text import (
    ascii_lower,
    extract_keyword_candidates,
    light_clean,
    extract_words,
    tokenize_with_breaks,
)
from nextread.operators.articles import deduplicate_articles
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import get_top_n

BASE_STOP_LIST = "base"
NEWS_STOP_LIST = "news"
HEADLINE_FIELDS = ("title", "caption")
WORD_CLOUD_SIZE = 100
# Stop lists up to this size are inlined in the query as literals; longer ones are joined.
MAX_INLINE_STOP_WORDS = 5_000
# Phrase scores within this tolerance of the maximum are treated as ties.
SCORE_TOLERANCE = 1e-9


def clean_text_fields(
    articles: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return each article's text fields as ``<field>_cleaned``: lowercased, with punctuation and digits removed."""
    cleaned_columns = (
        light_clean(col(name)).alias(f"{name}_cleaned") for name in fields
    )
    return deduplicate_articles(articles, *fields).select("page_id", *cleaned_columns)


def strip_stop_word_accents(stop_words: DataFrame) -> DataFrame:
    """Strip accents from stop words. Accented entries would otherwise never match normalised words or keywords."""
    return stop_words.withColumn("word", ascii_lower("word"))


def lemmatize_articles(
    articles: DataFrame, stop_words: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Lemmatise each article's full text, excluding stop words, into one row per token with its ``position``.

    An article with no tokens yields a single row with a null ``word``.
    """
    texts = _normalize_to_ascii(articles, concat_ws(" ", *TEXT_FIELDS))
    masked = _mask_stop_words(
        texts, extract_words(col("text")), stop_words, [BASE_STOP_LIST]
    )
    tokens = masked.select(
        "page_id", posexplode_outer(array_remove("words", "")).alias("position", "word")
    )
    tokens_with_lemmas = join_lookup(tokens, lemmas.select("word", "lemma"), "word")
    return tokens_with_lemmas.select(
        "page_id", "position", coalesce("lemma", "word").alias("word")
    )


def build_cleaned_text(
    articles: DataFrame, stop_words: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Return each article's space-separated lemmas and word count."""
    return _collect_words(lemmatize_articles(articles, stop_words, lemmas)).select(
        "page_id",
        array_join("words", " ").alias("clean_text"),
        size("words").alias("n_words"),
    )


def keywords(
    articles: DataFrame, stop_words: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return each article's distinct content words in order of first occurrence; empty if any field is null."""
    texts = _normalize_to_ascii(
        articles, concat(*(part for name in fields for part in (col(name), lit(" "))))
    )
    masked = _mask_stop_words(
        texts,
        extract_keyword_candidates(col("text")),
        stop_words,
        [BASE_STOP_LIST, NEWS_STOP_LIST],
    )
    return masked.selectExpr(
        "page_id", "coalesce(array_except(words, array('')), array()) AS keywords"
    )


def get_top_headline_words(
    articles: DataFrame, stop_words: DataFrame, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top title and caption keywords by document frequency."""
    words = keywords(articles, stop_words, HEADLINE_FIELDS).select(
        explode_outer("keywords").alias("word")
    )
    counts = (
        words.groupBy("word")
        .agg(count("word").alias("n_articles"))
        .where("n_articles > 0")
    )
    return get_top_n(counts, [-col("n_articles"), col("word")], limit).select(
        "place", "word", "n_articles"
    )


def extract_key_phrases(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Extract the top phrase from each article body using RAKE (Rose et al., 2010), or null if there is none.

    A phrase is a sequence of words delimited by stop words or punctuation. A word's score is its degree divided by
    its frequency, which is the mean length of the phrases it occurs in. A phrase's score is the sum of its word scores.
    """
    bodies = deduplicate_articles(articles, "body")
    masked = _mask_stop_words(
        bodies, tokenize_with_breaks(col("body")), stop_words, [BASE_STOP_LIST]
    )
    # After joining on spaces, empty tokens become consecutive spaces, which mark the phrase boundaries.
    candidate_phrases = split(trim(array_join("words", " ")), " {2,}")
    scored_phrases = (
        masked.select(
            "page_id",
            posexplode_outer(candidate_phrases).alias("phrase_no", "key_phrase"),
        )
        .withColumn("words", split("key_phrase", " "))
        .select(
            "*",
            size("words").alias("length"),
            posexplode_outer("words").alias("position", "word"),
        )
        # Keep the phrase text only on the first word's row, or data size would be quadratic in phrase length.
        .withColumn("key_phrase", when(col("position") == 0, col("key_phrase")))
        .withColumn(
            "word_score", avg("length").over(Window.partitionBy("page_id", "word"))
        )
        .groupBy("page_id", "phrase_no")
        .agg(
            F.max("key_phrase").alias("key_phrase"), F.sum("word_score").alias("score")
        )
    )
    max_score = F.max("score").over(Window.partitionBy("page_id"))
    is_best = (col("key_phrase") != "") & (col("score") >= max_score - SCORE_TOLERANCE)
    return (
        scored_phrases.withColumn(
            "best", when(is_best, struct("phrase_no", "key_phrase", "score"))
        )
        .groupBy("page_id")
        .agg(F.min("best").alias("best"))
        .select("page_id", "best.key_phrase", "best.score")
    )


def _normalize_to_ascii(articles: DataFrame, text: Column) -> DataFrame:
    """Convert text to lowercase ASCII before the shuffle by page, as Spark loses partitioning across a Python UDF."""
    return deduplicate_articles(articles, ascii_lower(text).alias("text"))


def _mask_stop_words(
    texts: DataFrame, words: Column, stop_words: DataFrame, list_names: Sequence[str]
) -> DataFrame:
    """Return each article's ``words`` array with stop words replaced by empty strings."""
    selected_stop_words = stop_words.where(col("word_list").isin(*list_names)).select(
        "word"
    )
    inline_stop_words = [
        row.word
        for row in selected_stop_words.limit(MAX_INLINE_STOP_WORDS + 1).collect()
    ]
    if len(inline_stop_words) <= MAX_INLINE_STOP_WORDS:
        masked_words = transform(
            words, lambda word: when(word.isin(inline_stop_words), "").otherwise(word)
        )
        return texts.select("page_id", masked_words.alias("words"))
    tokens = texts.select("page_id", posexplode_outer(words).alias("position", "word"))
    flagged_tokens = join_lookup(
        tokens, selected_stop_words.distinct().withColumn("blank", lit("")), "word"
    )
    return _collect_words(flagged_tokens.withColumn("word", coalesce("blank", "word")))


def _collect_words(tokens: DataFrame) -> DataFrame:
    indexed_word = when(col("word").isNotNull(), struct("position", "word"))
    return tokens.groupBy("page_id").agg(
        sort_array(collect_list(indexed_word)).getField("word").alias("words")
    )
