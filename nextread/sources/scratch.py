"""Materialize intermediate results to scratch storage that survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar, copy_context
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextread.sources.filesystem import resolve_hadoop_path, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_run_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_run_folders_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="nextread-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's checkpoint subdirectory, which is deleted on exit."""
    with _run_folders_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        run_dirs = _run_folders.setdefault(spark.sparkContext, {})
        if checkpoint_dir not in run_dirs:
            run_dirs[checkpoint_dir] = join_path(
                checkpoint_dir, f"nextread-{uuid.uuid4().hex}"
            )
            fs, run_dir = resolve_hadoop_path(spark, run_dirs[checkpoint_dir])
            fs.mkdirs(run_dir)
            fs.deleteOnExit(run_dir)
        return join_path(run_dirs[checkpoint_dir], f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized in a block or job when it exits. Results must be saved before then."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def current_scope() -> Context:
    """Capture the active scratch scope as a context.

    Data materialized through the context's ``run`` lives as long as that scope, even if others are opened later.
    """
    return copy_context()


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard unless the session sets a codec. Snappy cannot compress unique IDs."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, None) or "zstd"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage as Parquet and reading it back.

    Downstream steps benefit from column pruning, and Spark plans their joins using the actual data size.
    """
    return _write_scratch(rows.sparkSession, rows, label, _scope.get(), compact=True)


def materialize_result(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate data that it materialized."""
    outer_scope = _scope.get()
    with scratch_scope():
        rows = build_fn()
        return _write_scratch(rows.sparkSession, rows, label, outer_scope)


@contextmanager
def temporary_copy(
    spark: SparkSession, rows: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` and delete it on exit. The input may belong to another session."""
    with ExitStack() as cleanup:
        yield _write_scratch(spark, rows, label, cleanup)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and scans it without starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_scratch(
    spark: SparkSession,
    rows: DataFrame,
    label: str,
    cleanup: ExitStack | None,
    compact: bool = False,
) -> DataFrame:
    path = new_scratch_path(spark, label)
    (compressed_writer(rows) if compact else rows.write).parquet(path)
    if cleanup:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        cleanup.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)
