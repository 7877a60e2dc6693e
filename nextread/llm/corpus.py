"""Shared helpers for corpus operators: document loading and cleaning, Arrow UDFs and step materialization."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    sha2,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nextread.columns import require_columns
from nextread.llm.arrays import CHUNK_BYTES, iter_chunks
from nextread.operators.joins import join_lookup
from nextread.session import configure, apply_default_settings
from nextread.sources.scratch import materialize_result
from nextread.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}
# Cap the batch size: Python workers hold several copies of each batch outside the executor heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8MB"}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_running_steps: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}
_steps_lock = threading.Lock()


def read_corpus_table(
    spark: SparkSession, data_root: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory ``<data_root>/<name>.parquet`` with its declared schema."""
    return (
        configure_for_texts(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_root, name))
    )


def configure_for_texts(spark: SparkSession) -> SparkSession:
    apply_default_settings(configure(spark), BATCH_SETTINGS)
    return spark


def whole_text(column: str = "text") -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    valid_df = docs.where("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    row = F.struct("*")
    return (
        valid_df.groupBy("doc_id")
        .agg(max_by(row, F.struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    )


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each exact duplicate's ``doc_id`` and ``original_id``, the smallest id with the same text."""

    def find_duplicates() -> DataFrame:
        digests = store(
            texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")), "digests"
        )
        originals = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), count("*").alias("n")
        )
        duplicates = join_lookup(digests, originals.where("n > 1"), "digest", "inner")
        return duplicates.where("doc_id > original_id").select("doc_id", "original_id")

    return materialize_step(texts.sparkSession, find_duplicates, "copies")


def chunked_udf(
    func: Callable[..., Mapping[str, np.ndarray | pa.Array | list]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued UDF from a function that takes Arrow arrays and returns arrays keyed by field name.

    ``func`` is called on chunks of complete rows, each holding about ``chunk_bytes`` of the first column.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def process_chunk(columns: list[pa.Array]) -> pa.Array:
        result = func(*columns)
        arrays = [pa.array(result[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            process_chunk([column[rows] for column in columns])
            for rows in iter_chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting existing columns with the same names."""
    return _flatten(docs.select(F.struct("*").alias("row"), struct.alias("added")))


def with_joined_fields(
    docs: DataFrame, annotations: DataFrame, struct: Column
) -> DataFrame:
    """Like ``with_fields``, for a struct computed from ``text`` and ``annotations``, left-joined on ``doc_id``."""
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        annotations, "doc_id", "left"
    )
    return _flatten(
        joined.withColumn("text", whole_text("row.text")).select(
            "row", struct.alias("added")
        )
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    return materialize_step(rows.sparkSession, lambda: rows, label)


def materialize_step(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like ``store``, but also clean up any intermediate tables materialized by ``build``."""
    with _shuffle_cleanup(spark):
        return materialize_result(build, label)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Files otherwise accumulate across steps until garbage collection."""
    with _steps_lock:
        if not _running_steps[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _steps_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )


def _flatten(rows: DataFrame) -> DataFrame:
    existing, added = (rows.schema[name].dataType.names for name in ("row", "added"))
    return rows.select(
        *(
            col("row")[name].alias(name)
            for name in existing
            if name.lower() not in added
        ),
        "added.*"
    )
