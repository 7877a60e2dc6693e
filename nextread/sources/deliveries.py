"""Parse deliveries of CSV files, which may be malformed or have different headers, into one table.

A delivery is a DataFrame with one row per file: ``file_path``, ``arrived_at`` and ``file_text``. Files are
parsed within their partitions, without a shuffle. A parsed row holds a file's ``header`` and some or all of its raw
``records``, numbered from ``first_record_no``. If the whole file is skipped, ``fault`` holds the reason instead.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    is_valid_utf8,
    lit,
    map_from_arrays,
    max_by,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nextread.columns import MissingColumnsError
from nextread.functions.csv_text import (
    csv_fields,
    split_csv_records,
    ends_inside_quote,
    field_value,
)
from nextread.operators.joins import join_lookup

logger = logging.getLogger(__name__)

ARTICLE_FOLDER = "articles"
HISTORY_FOLDER = "histories"
# Sort key that puts records in delivery order.
DELIVERY_ORDER = ("arrived_at", "file_path", "record_no")


def is_csv_in(*folders: str) -> Column:
    """Return whether ``file_path`` is a ``.csv`` file directly under one of the given folders."""
    return col("file_path").rlike(
        rf"\A(?:{'|'.join(map(re.escape, folders))})/[^/]*\.csv\z"
    )


def detect_file_error(
    is_empty: Column, is_utf8: Column, is_cut: Column, has_long_record: Column
) -> Column:
    """Return the error code of the first check that a file fails, or null if it is valid."""
    return (
        when(is_empty, "empty")
        .when(~is_utf8, "not_utf8")
        .when(is_cut, "ends_inside_quote")
        .when(has_long_record, "too_many_fields")
    )


def parse_files(delivery: DataFrame) -> DataFrame:
    """Parse and validate a delivery, returning one row per file."""
    lines, table = col("lines"), col("table")
    file_error = detect_file_error(
        is_empty=get(lines, 0).isNull(),
        is_utf8=is_valid_utf8("file_text"),
        is_cut=ends_inside_quote(try_element_at(lines, lit(-1))),
        has_long_record=array_max(transform(table, size)) > size(get(table, 0)),
    )
    is_readable = col("fault").isNull()
    return (
        delivery.withColumn("lines", split_csv_records(col("file_text")))
        .withColumn("table", transform(lines, csv_fields))
        .withColumn("fault", file_error)
        .select(
            "file_path",
            "arrived_at",
            "fault",
            when(is_readable, transform(get(table, 0), field_value)).alias("header"),
            when(is_readable, F.slice(table, 2, size(table))).alias("records"),
            lit(1).cast("bigint").alias("first_record_no"),
        )
    )


class ArrivingFiles(NamedTuple):
    """A streaming DataFrame with one row per file, and the function that parses each micro-batch."""

    files: DataFrame
    parse: Callable[[DataFrame], DataFrame] = parse_files


def rename_headers(
    parsed: DataFrame, column_mapping: Mapping[str, str] | None
) -> DataFrame:
    """Map header names to column names, leaving unmapped names unchanged."""
    if not column_mapping:
        return parsed
    name_map = map_from_arrays(
        lit(list(column_mapping)), lit(list(column_mapping.values()))
    )
    return parsed.withColumn(
        "header", transform("header", lambda name: coalesce(name_map[name], name))
    )


def require_headers(
    parsed: DataFrame, required_columns: Sequence[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that appear in no readable file's header."""
    found = parsed.agg(
        *(bool_or(array_contains("header", name)) for name in required_columns)
    ).first()
    if missing := [
        name
        for name, is_found in zip(required_columns, found, strict=True)
        if not is_found
    ]:
        raise MissingColumnsError(
            f"no readable file of {table_name} has the columns: {', '.join(missing)}"
        )


def extract_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record, with ``file_path``, ``arrived_at``, ``record_no`` and the schema's columns.

    Columns are resolved by name from each file's header. Missing values, empty values and failed casts become null.
    """
    column_indices_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in schema.names
    )
    records = (
        parsed.withColumn("slots", expr(f"array({column_indices_sql})"))
        .select(
            "file_path",
            "arrived_at",
            "first_record_no",
            "slots",
            posexplode_outer("records"),
        )
        .where("pos IS NOT NULL")
    )
    typed_columns = (
        field_value(expr(f"get(col, slots[{index}])"))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schema)
    )
    return records.select(
        "file_path",
        "arrived_at",
        expr("first_record_no + pos AS record_no"),
        *typed_columns,
    )


def latest_versions(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each non-null key, by arrival time, file path and record number."""
    latest_record = max_by(struct("*"), struct(*DELIVERY_ORDER)).alias("last")
    return (
        records.where(col(key).isNotNull())
        .groupBy(key)
        .agg(latest_record)
        .select("last.*")
    )


def find_superseded_records(
    records: DataFrame, latest: DataFrame, key: str
) -> DataFrame:
    """Return the records whose values differ from the latest version with the same key."""
    row_hash = xxhash64(
        to_json(
            struct(*(name for name in records.columns if name not in DELIVERY_ORDER))
        )
    )
    joined = join_lookup(
        records, latest.select(key, row_hash.alias("latest")), key, "inner"
    )
    return joined.where(row_hash != col("latest")).drop("latest")


def get_skipped_files(parsed: DataFrame) -> DataFrame:
    """Return the path and error code of each file that failed validation."""
    return parsed.where("fault IS NOT NULL").select("file_path", "fault")


def log_skipped_files(skipped_files: DataFrame) -> None:
    """Log the number of skipped files and an example path for each error code."""
    for error_code, n_files, example_path in (
        skipped_files.groupBy("fault").agg(count("*"), F.min("file_path")).collect()
    ):
        logger.warning(
            "skipped %d file(s) as %s, such as %s", n_files, error_code, example_path
        )


def audit_delivery(delivery: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Report each file as read (with record and column counts), skipped (malformed) or ignored (unexpected path)."""
    is_expected_path = is_csv_in(*folders)
    parsed = parse_files(
        delivery.withColumn("file_text", when(is_expected_path, col("file_text")))
    )
    return parsed.select(
        "file_path",
        when(~is_expected_path, "ignored")
        .when(col("fault").isNull(), "read")
        .otherwise("skipped")
        .alias("status"),
        array_size("records").cast("bigint").alias("n_records"),
        array_size("header").alias("n_columns"),
    )
