"""Parse raw reading histories (one row of parallel lists per reader) into one row per read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    expr,
    hour,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    timestamp_millis,
    transform,
    weekday,
    when,
)

from nextread.columns import ENGAGEMENT_METRICS, require_columns
from nextread.functions.lists import DECIMAL_NUMBER, IDENTIFIER, INTEGER
from nextread.functions.times import (
    day_period,
    format_timestamp,
    is_weekend,
    minutes_between,
)
from nextread.operators.articles import filter_viewed_articles, deduplicate_articles
from nextread.operators.joins import join_lookup
from nextread.operators.ordering import with_sequence
from nextread.sources.scratch import materialize

# Maps each parallel list column to its exploded column name and expected element type.
LIST_COLUMN_SPECS = {
    "history": ("page_id", IDENTIFIER),
    "timestamp_history": ("epoch_millis", INTEGER),
    "number_of_clicks_history": ("number_of_clicks", INTEGER),
    "time_on_page_history": ("time_on_page", INTEGER),
    "scroll_percentage_history": ("scroll_percentage", DECIMAL_NUMBER),
    "page_visits_count_history": ("page_visits_count", INTEGER),
}
REQUIRED_COLUMNS = ("user_id", "user_type", "history_size", *LIST_COLUMN_SPECS)
# Readers whose declared history_size is below this have too little history to train on.
COLD_START_THRESHOLD = 5


def deduplicate_histories(histories: DataFrame) -> DataFrame:
    """Return one row per reader. Rows with the same ``user_id`` are treated as duplicates."""
    return histories.dropDuplicates(["user_id"])


def get_rejected_histories(histories: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with all original columns plus ``reason`` and ``bad_column``."""
    return _parse_and_validate(histories).select(
        *histories.columns, expr("inline(if(fault IS NULL, NULL, array(fault)))")
    )


def explode_histories(histories: DataFrame, *keep: str) -> DataFrame:
    """Explode valid histories into one typed row per list position, passing through the ``keep`` columns.

    Each row holds a reader's full history, so the time since the previous read is computed by sorting the
    arrays within the row, without a shuffle or a window.
    """
    parsed = _parse_and_validate(histories).withColumns(
        {
            "read_no": expr("sequence(1, size(page_id))"),
            "at": col("epoch_millis").try_cast("array<bigint>"),
        }
    )
    sorted_reads = sort_array(
        arrays_zip("at", "read_no", "page_id", *ENGAGEMENT_METRICS)
    )
    reads = (
        parsed.select(*keep, when(col("fault").isNull(), sorted_reads).alias("read"))
        # The first read uses its own timestamp as the previous one, so its minutes_since_last is 0.
        .withColumn(
            "previous_at",
            expr("concat(slice(read.at, 1, 1), slice(read.at, 1, size(read) - 1))"),
        ).select(*keep, inline(arrays_zip("read", "previous_at")))
    )
    element_types = dict(LIST_COLUMN_SPECS.values())
    read_at = timestamp_millis("read.at")
    return reads.select(
        *keep,
        "read.read_no",
        IDENTIFIER.cast(col("read.page_id")).alias("page_id"),
        read_at.alias("read_at"),
        *(
            element_types[name].cast(col(f"read.{name}")).alias(name)
            for name in ENGAGEMENT_METRICS
        ),
        minutes_between(timestamp_millis("previous_at"), read_at).alias(
            "minutes_since_last"
        ),
    )


def build_typed_reads(
    histories: DataFrame,
    cold_start_threshold: int = COLD_START_THRESHOLD,
    has_copies: bool = True,
) -> DataFrame:
    """Return all reads from valid histories, with the time since the last read, time features and a cold-start flag.

    ``has_copies=False`` skips the deduplication shuffle and is only safe if the input has one row per reader.
    """
    read_at = col("read_at")
    deduplicated = deduplicate_histories(histories) if has_copies else histories
    return explode_histories(
        deduplicated, "user_id", "user_type", "history_size"
    ).select(
        "user_id",
        "read_no",
        "user_type",
        "history_size",
        "page_id",
        "read_at",
        *ENGAGEMENT_METRICS,
        "minutes_since_last",
        weekday(read_at).alias("read_weekday"),
        hour(read_at).alias("read_hour"),
        is_weekend(read_at).alias("is_weekend"),
        day_period(read_at).alias("day_period"),
        coalesce(col("history_size") < cold_start_threshold, lit(False)).alias(
            "cold_start"
        ),
    )


def timeline(user_id: str, histories: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one reader's reads with headlines, numbered chronologically from 0. A rejected history yields no rows."""
    reads = materialize(
        build_typed_reads(histories.where(col("user_id") == user_id)), "own-reads"
    )
    ordered = with_sequence(
        reads, ["user_id"], [col("read_at"), col("read_no")], weight=lit(1)
    )
    headlines = deduplicate_articles(
        filter_viewed_articles(articles, reads),
        "title",
        "url",
        lit(True).alias("in_catalogue"),
    )
    steps = join_lookup(ordered, headlines, "page_id").withColumnRenamed(
        "preceding", "step_no"
    )
    columns = (
        "read_no",
        "page_id",
        "read_at",
        "minutes_since_last",
        *ENGAGEMENT_METRICS,
    )
    return steps.fillna({"in_catalogue": False}).select(
        "user_id", "step_no", *columns, "in_catalogue", "title", "url"
    )


def find_most_active_reader(reads: DataFrame) -> str | None:
    """Return the ID of the reader with the most reads (the smallest ID on ties), or None if there are no reads."""
    top_reader = (
        reads.groupBy("user_id").count().orderBy(desc("count"), "user_id").first()
    )
    return top_reader and top_reader.user_id


def parse_reads_lenient(histories: DataFrame, separator: str = ", ") -> DataFrame:
    """Explode all histories, including malformed ones. Missing or unparseable values become null."""
    arrays = deduplicate_histories(histories).select(
        "user_id",
        *(
            coalesce(split(name, separator), array()).alias(element)
            for name, (element, _) in LIST_COLUMN_SPECS.items()
        ),
    )
    element_types = dict(LIST_COLUMN_SPECS.values())
    reads = arrays.select(
        "user_id", posexplode_outer(arrays_zip(*element_types)).alias("index", "read")
    )
    return reads.select(
        "user_id",
        coalesce(col("index") + 1, lit(1)).alias("read_no"),
        "read.page_id",
        timestamp_millis(INTEGER.parse(col("read.epoch_millis"))).alias("read_at"),
        *(
            element_types[name].parse(col(f"read.{name}")).alias(name)
            for name in ENGAGEMENT_METRICS
        ),
    )


def format_history_timestamps(histories: DataFrame) -> DataFrame:
    """Format each reader's valid timestamps as strings, and add the earliest and latest across all readers."""
    millis = array_compact(transform(split("timestamp_history", ","), INTEGER.parse))

    def format_millis(epoch_millis: Column) -> Column:
        return format_timestamp(timestamp_millis(epoch_millis))

    time_range = histories.select(explode(millis).alias("at")).agg(
        struct(
            format_millis(F.min("at")).alias("oldest_read"),
            format_millis(F.max("at")).alias("newest_read"),
        )
    )
    read_times = coalesce(transform(millis, format_millis), array()).alias("read_times")
    return (
        deduplicate_histories(histories)
        .withColumn("span", time_range.scalar())
        .select("user_id", read_times, "span.*")
    )


def _parse_and_validate(histories: DataFrame) -> DataFrame:
    """Split each list into an array named after its element, and add the first validation error, if any, as ``fault``.

    Callers explode rows conditionally on ``fault`` instead of filtering on it: Spark would push the predicate
    below this projection and split every list twice.
    """
    require_columns(histories, REQUIRED_COLUMNS, "reader_histories")
    arrays = {
        element: split(name, ",") for name, (element, _) in LIST_COLUMN_SPECS.items()
    }
    invalid_flags = {
        f"broken_{name}": element_type.is_broken_in(col(name))
        for name, (_, element_type) in LIST_COLUMN_SPECS.items()
    }
    checks = [
        ("user_id IS NULL", "missing_reader", "user_id"),
        *((f"{name} IS NULL", "missing_list", name) for name in LIST_COLUMN_SPECS),
        *(
            (f"size({element}) != size(page_id)", "uneven_lists", name)
            for name, (element, _) in LIST_COLUMN_SPECS.items()
        ),
        *((f"broken_{name}", "bad_value", name) for name in LIST_COLUMN_SPECS),
    ]
    error_exprs = ", ".join(
        "if({}, struct('{}' AS reason, '{}' AS bad_column), NULL)".format(*check)
        for check in checks
    )
    return histories.withColumns(arrays | invalid_flags).withColumn(
        "fault", expr(f"coalesce({error_exprs})")
    )
