"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data root. Its result is materialized as Parquet
in the shared scratch directory and read back by the next stage, so losing an executor only reruns that executor's tasks.
Every stage except the last returns only the ``documents`` columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from nextread.llm.bpe import load_tokenizer
from nextread.llm.corpus import (
    DOCUMENT_COLUMNS,
    configure_for_texts,
    read_corpus_table,
    materialize_step,
)
from nextread.llm.dart_minhash import drop_near_duplicates
from nextread.llm.language_id import fit_language_models, with_language
from nextread.llm.mixing import mix_sources
from nextread.llm.packing import split_into_pieces, pack_pieces
from nextread.llm.suffix_dedup import remove_repeated_bytes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and filter out texts with an unknown language or no letters.

    Rows are classified independently, regardless of their IDs, and are not modified.
    """
    docs = _select_document_columns(spark, docs)
    return (
        with_language(docs, fit_language_models(docs))
        .where("NOT rejected")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each cluster.

    Rows with a null ID are dropped, and a duplicated ID is kept only once.
    """
    return drop_near_duplicates(_select_document_columns(spark, docs))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, respecting character boundaries.

    Documents with no matches pass through unchanged, even if their text is null. Fully removed documents are dropped.
    """
    deduped_df = remove_repeated_bytes(
        _select_document_columns(spark, docs), whole_characters=True
    )
    is_modified = col("n_removed") > 0
    remaining_text = col("kept").cast("string")
    updated_columns = {
        "text": when(is_modified, remaining_text).otherwise(col("text")),
        "n_chars": when(is_modified, length(remaining_text)).otherwise(col("n_chars")),
    }
    return (
        deduped_df.where("n_removed = 0 OR n_removed < n_bytes")
        .withColumns(updated_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def flatten_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total token count."""
    return mix_sources(_select_document_columns(spark, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids`` and sequence position. Duplicate rows are each packed."""
    pieces_df = split_into_pieces(
        _select_document_columns(spark, docs), load_tokenizer(spark)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_strings),
    ("temperature_mixing", flatten_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``.

    Each intermediate table is deleted once the next one is materialized.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        return materialize_step(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_for_texts(spark)
    return docs.select(*DOCUMENT_COLUMNS)
