"""Read CSV files from a local folder or an object store.

A small file is parsed whole, as one row. A large file is read in parallel splits, with the same grammar and the same
result. A task cannot know whether its split starts inside a quoted field, so it tracks the quote state for both cases.
Composing the state transitions of consecutive splits then resolves each split's actual start state. Only the few
records that a task could not assemble locally are shuffled.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    is_valid_utf8,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    nullif,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from nextread.functions.csv_text import csv_fields, field_value
from nextread.operators.joins import join_lookup
from nextread.sources.csv_splits import scan_splits
from nextread.sources.deliveries import (
    ArrivingFiles,
    detect_file_error,
    extract_records,
    parse_files,
    rename_headers,
    require_headers,
    get_skipped_files,
)
from nextread.sources.filesystem import escape_glob, normalize_glob_paths
from nextread.sources.scratch import materialize, create_small_dataframe

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
CSV_FILES = "*.csv"
MAX_WHOLE_FILE_BYTES = 32 * 2**20
# A record and a few copies of it must fit in one task's memory.
MAX_RECORD_BYTES = 256 * 2**20
# Limits the paths collected to the driver per micro-batch of a watched folder.
FILES_PER_BATCH = 1_000


class RecordTooLargeError(ValueError):
    """Raised when an otherwise valid CSV file has a record too large for a single task."""


def parse_csv_files(
    spark: SparkSession,
    source: str | Sequence[str],
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    stored: bool = False,
) -> DataFrame:
    """Parse the ``.csv`` files from a folder (non-recursively), a glob or a list of paths.

    With ``stored``, the result is materialized so repeated scans do not reparse. Large files are always materialized.
    """
    paths = normalize_glob_paths([source] if isinstance(source, str) else source)
    nonempty_files = _parse_nonempty_files(spark, paths, max_whole_bytes, stored)
    empty_files = _parse_empty_files(spark, paths)
    return nonempty_files.unionByName(
        materialize(empty_files, "empty-files") if stored else empty_files
    )


def read_csv_strict(
    spark: SparkSession,
    source: str | Sequence[str],
    schema: str,
    header_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV records when a partial load is unacceptable, failing on a malformed file or a missing column."""
    struct_type = StructType.fromDDL(schema)
    parsed = rename_headers(parse_csv_files(spark, source, stored=True), header_mapping)
    if malformed_file := get_skipped_files(parsed).where("fault != 'empty'").first():
        raise ValueError(
            f"cannot read {malformed_file.file_path}: {malformed_file.fault}"
        )
    require_headers(parsed, struct_type.names, str(source))
    return extract_records(parsed, struct_type)


def watch_folder(
    spark: SparkSession, folder: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> ArrivingFiles:
    """Stream the ``.csv`` files that land in a folder. Only paths are streamed, so files can be of any size."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        # A zero-byte file triggers a micro-batch but does not appear in its rows.
        empty_files = _parse_empty_files(spark, [folder])
        paths = normalize_glob_paths(
            escape_glob(row.file_path) for row in batch_df.select("file_path").collect()
        )
        return (
            _parse_nonempty_files(spark, paths, max_whole_bytes).unionByName(
                empty_files
            )
            if paths
            else empty_files
        )

    options = {"pathGlobFilter": CSV_FILES, "maxFilesPerTrigger": FILES_PER_BATCH}
    files = spark.readStream.load(folder, "binaryFile", FILE_SCHEMA, **options)
    return ArrivingFiles(files.selectExpr("path AS file_path"), parse_batch)


def _parse_nonempty_files(
    spark: SparkSession, paths: list[str], max_whole_bytes: int, stored: bool = False
) -> DataFrame:
    files = spark.read.load(paths, format="binaryFile", pathGlobFilter=CSV_FILES)
    is_large = col("_metadata.file_size") > max_whole_bytes
    parsed = _parse_whole_files(files.where(~is_large))
    if stored:
        parsed = materialize(parsed, "parsed-files")
    if files.where(is_large).select("path").isEmpty():
        return parsed
    return parsed.unionByName(
        _parse_lines(
            spark.read.text(paths, lineSep="\n", pathGlobFilter=CSV_FILES).where(
                is_large
            )
        )
    )


def _parse_empty_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return parsed rows for zero-byte files, which appear in the file listing but are skipped by scans."""
    files = spark.read.load(paths, format="binaryFile", pathGlobFilter=CSV_FILES)
    listed_files = create_small_dataframe(
        spark,
        [(unquote(uri).replace(":///", ":/", 1),) for uri in files.inputFiles()],
        "path string",
    )
    empty_files = listed_files.join(files.select("path"), "path", "left_anti")
    return _parse_whole_files(
        files.limit(0).unionByName(empty_files, allowMissingColumns=True)
    )


def _parse_whole_files(files: DataFrame) -> DataFrame:
    return parse_files(
        files.selectExpr(
            "path AS file_path",
            "modificationTime AS arrived_at",
            "string(content) AS file_text",
        )
    )


def _parse_lines(text_df: DataFrame) -> DataFrame:
    """Parse lines into one row per record of each valid file, plus one row per file with its header or error."""
    fragments = materialize(_with_parsed_fields(scan_splits(text_df)), "pieces")
    splits = materialize(_resolve_split_states(fragments), "splits")
    file_error = detect_file_error(
        ~bool_or("has_text"),
        bool_and("is_utf8"),
        max_by("ends_inside", "split"),
        lit(False),
    )
    files = splits.groupBy("file_path", "arrived_at").agg(file_error.alias("fault"))
    # The split states already reveal an unterminated quote, so the rest of that file is never assembled.
    readable_splits = join_lookup(
        splits, files.where("fault IS NULL").select("file_path"), "file_path", "inner"
    )
    split_starts = materialize(
        readable_splits.select("file_path", "split", "start", "n_before"),
        "split-starts",
    )
    resolved_fragments = join_lookup(
        fragments, split_starts, ["file_path", "split"], "inner"
    )
    records = _assemble_records(
        resolved_fragments.withColumn("record_no", expr("n_before + n_ended[start]"))
    )

    header = first("first_fields", ignorenulls=True)
    has_extra_fields = F.max("n_fields") > size(header)
    field_counts = records.selectExpr(
        "file_path",
        "size(fields) AS n_fields",
        "if(record_no = 0, fields, NULL) first_fields",
    )
    file_headers = field_counts.groupBy("file_path").agg(
        transform(header, field_value).alias("header"),
        detect_file_error(lit(False), lit(True), lit(False), has_extra_fields).alias(
            "late_fault"
        ),
    )
    files = files.join(file_headers, "file_path", "left").withColumn(
        "fault", coalesce("fault", "late_fault")
    )
    # Materialize so the planner knows this table is small; otherwise the join would shuffle the records.
    files = materialize(files, "files")
    valid_records = join_lookup(
        records.where("record_no > 0"),
        files.where("fault IS NULL"),
        "file_path",
        "inner",
    ).selectExpr(
        "file_path",
        "arrived_at",
        "header",
        "array(fields) AS records",
        "record_no AS first_record_no",
    )
    file_metadata = files.selectExpr(
        "file_path", "arrived_at", "fault", "if(fault IS NULL, header, NULL) AS header"
    )
    return valid_records.unionByName(file_metadata, allowMissingColumns=True)


def _with_parsed_fields(fragments: DataFrame) -> DataFrame:
    """Parse each fragment into ``fields`` as if it were a complete record. Keep ``value`` only if parsing is lossy."""
    value = col("value")
    metadata_columns = {
        "n_bytes": octet_length(value) + 1,
        "is_utf8": is_valid_utf8(value),
        "line_end": when(value.endswith("\r"), "\r").otherwise(""),
    }
    return (
        fragments.withColumns(metadata_columns)
        .withColumn(
            "fields",
            when(col("n_bytes") <= MAX_RECORD_BYTES, _parse_record_fields(value)),
        )
        .withColumn("value", nullif(value, _rejoin_fields()))
    )


def _parse_record_fields(record: Column) -> Column:
    return csv_fields(
        when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(record)
    )


def _rejoin_fields() -> Column:
    return concat(array_join("fields", ","), "line_end")


def _resolve_split_states(fragments: DataFrame) -> DataFrame:
    """Resolve each split's ``start`` state (0 or 1), whether it ``ends_inside`` a quote, and its record offset."""
    splits = fragments.groupBy("file_path", "arrived_at", "split").agg(
        max_by("inside", "line").alias("step"),
        array(*(F.sum(col("ends_record")[start]) for start in (0, 1))).alias(
            "n_records"
        ),
        bool_or("has_text").alias("has_text"),
        bool_and("is_utf8").alias("is_utf8"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    n_records = expr("n_records[start]")
    return (
        _with_quote_states(splits, file_window)
        .withColumn("ends_inside", col("inside")[0])
        .withColumn(
            "start", lag("ends_inside", default=False).over(file_window).cast("int")
        )
        .withColumn("n_before", F.sum(n_records).over(file_window) - n_records)
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the ``step`` transitions into the cumulative quote state ``inside``, for both start states.

    A transition preserves, flips or resets the state, so each state is the last reset value with later flips applied.
    """
    from_outside = col("step")[0]
    from_inside = col("step")[1]
    flip_parity = col("flipped")
    base_state = col("pinned")
    return (
        df.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumn(
            "pinned",
            last(
                when(from_outside == from_inside, from_outside != flip_parity), True
            ).over(window),
        )
        .withColumn(
            "inside",
            array(
                *(
                    coalesce(base_state, lit(start)) != flip_parity
                    for start in (False, True)
                )
            ),
        )
        .drop("step", "flipped", "pinned")
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    """Return the raw ``fields`` of each record, reassembling multi-fragment records and dropping blank lines."""
    keys = ["file_path", "record_no"]
    is_partial = expr("starts_inside[start] OR inside[start]")
    complete_records = fragments.where(~is_partial & col("has_text"))
    grouped_fragments = (
        fragments.where(is_partial)
        .withColumn("value", coalesce("value", _rejoin_fields()))
        .groupBy(*keys)
    )
    sizes = grouped_fragments.agg(F.sum("n_bytes").alias("n_bytes")).unionByName(
        complete_records.select(*keys, "n_bytes")
    )
    if oversized := sizes.where(col("n_bytes") > MAX_RECORD_BYTES).first():
        raise RecordTooLargeError(
            f"record {oversized.record_no} of {oversized.file_path} has {oversized.n_bytes} bytes; "
            f"no more than {MAX_RECORD_BYTES} can be read"
        )
    record_text = array_join(
        sort_array(collect_list(struct("split", "line", "value"))).getField("value"),
        "\n",
    )
    reassembled = grouped_fragments.agg(record_text.alias("record")).select(
        *keys, _parse_record_fields(col("record")).alias("fields")
    )
    return complete_records.select(*keys, "fields").unionByName(
        materialize(reassembled, "gathered-records")
    )
