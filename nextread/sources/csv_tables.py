"""Read and write CSV tables whose files share one header, using Spark's built-in CSV source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them rather than with a backslash, and preserve whitespace around values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, creating parent directories and overwriting existing output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, lineSep=LINE_END).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. All values round-trip except empty strings, which become null.

    The line separator is set explicitly because auto-detection would rewrite carriage returns inside values.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, lineSep=LINE_END, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
