"""Read the raw input tables from a data root on local disk or in an object store."""

from pyspark.sql import DataFrame, SparkSession

from nextread.columns import require_columns
from nextread.session import configure
from nextread.sources.deliveries import ArrivingFiles, is_csv_in
from nextread.sources.filesystem import escape_glob, join_path
from nextread.sources.schemas import TABLE_SCHEMAS

# Declared columns that no job depends on.
OPTIONAL_COLUMNS = ("timestamp_history_new",)


def table_path(data_root: str, name: str) -> str:
    return join_path(data_root, f"{name}.parquet")


def read_table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_root>/<name>.parquet`` with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_root, name))
    )


def required_columns(name: str) -> list[str]:
    return [
        column for column in TABLE_SCHEMAS[name].names if column not in OPTIONAL_COLUMNS
    ]


def read_checked_table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """Like ``read_table``, but raise if a required column is missing instead of reading it as null."""
    require_columns(
        spark.read.parquet(table_path(data_root, name)), required_columns(name), name
    )
    return read_table(spark, data_root, name)


def stream_table(
    spark: SparkSession, data_root: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly arriving Parquet files."""
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if the path is a glob.
    return reader.parquet(join_path(escape_glob(str(data_root)), f"{{{name}}}.parquet"))


def stream_delivery(
    spark: SparkSession, data_root: str, folder: str, files_per_batch: int | None = None
) -> ArrivingFiles:
    """Stream the existing and newly arriving CSV files in ``landing_files`` for the given folder."""
    return ArrivingFiles(
        stream_table(spark, data_root, "landing_files", files_per_batch).where(
            is_csv_in(folder)
        )
    )
