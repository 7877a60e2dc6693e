"""Predefined queries that run each corpus operator with default settings on a full ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from nextread.llm.bpe import load_tokenizer
from nextread.llm.compression_bands import (
    fit_bands,
    with_quality_metrics,
    with_filter_decision,
)
from nextread.llm.corpus import read_corpus_table, store
from nextread.llm.dart_minhash import find_near_duplicate_groups
from nextread.llm.de_bruijn import remove_repeated_passages
from nextread.llm.language_id import fit_language_models, with_language
from nextread.llm.mixing import build_mixing_schedule
from nextread.llm.packing import split_into_pieces, pack_pieces
from nextread.llm.suffix_dedup import remove_repeated_bytes
from nextread.llm.toxicity import fit_toxicity_model, with_toxicity

TOXICITY_THRESHOLD = 0.7


def temperature_mixing(spark: SparkSession, data_root: str) -> DataFrame:
    """Return one row per sampled document for a more uniform source mix with the same token count as the corpus."""
    return build_mixing_schedule(read_corpus_table(spark, data_root))


def language_id(spark: SparkSession, data_root: str) -> DataFrame:
    """Predict each document's language using models trained on the 80% of documents that are not ``held_out``."""
    docs = read_corpus_table(spark, data_root).withColumn("held_out", _in_fold(0, 5))
    models = fit_language_models(docs.where("NOT held_out"))
    return with_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def minhash_dedup(spark: SparkSession, data_root: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_root))


def sequence_packing(spark: SparkSession, data_root: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_root), load_tokenizer(spark)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def substring_dedup(spark: SparkSession, data_root: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return per-document counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_root).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_root: str) -> DataFrame:
    """Return each document's word metrics, compression ratio, filter decision and rejection reason."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = store(
        with_quality_metrics(read_corpus_table(spark, data_root)).drop("text"),
        "measures",
    )
    decisions = with_filter_decision(metrics, fit_bands(metrics))
    return decisions.select(
        "doc_id", *metric_cols, "base_failed", "kept", "ratio", "reason"
    )


def suffix_dedup(spark: SparkSession, data_root: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and return counts and a hash of the remaining text."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_root).select("doc_id", "text")
    )
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, training on labelled documents that are not ``held_out``."""
    docs = read_corpus_table(spark, data_root).withColumn("held_out", _in_fold(1, 3))
    # The labels table grows with the corpus, so always use a sort-merge join rather than a broadcast.
    examples = docs.where("NOT held_out").join(
        read_corpus_table(spark, data_root, "labels").hint("merge"), "doc_id"
    )
    scored = with_toxicity(docs, fit_toxicity_model(examples))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "score", predicted, "n_toxic_tokens", "toxic_spans"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
