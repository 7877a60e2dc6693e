"""Reader interest features: reads joined to articles and aggregated by category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from nextread.columns import CATEGORY_COLUMNS, GAP_COLUMNS, READ_KEYS
from nextread.functions.times import article_age, truncate_to_seconds
from nextread.operators.joins import join_lookup


def with_article_features(
    events: DataFrame,
    catalogue: DataFrame,
    time_column: str = "read_at",
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Enrich reads or views with the article's categories, publication time, age and an ``in_catalogue`` flag.

    The event time is truncated to seconds to match the precision of publication times.
    """
    article_features = catalogue.select(
        "page_id", "issued_at", *categories, col("page_id").alias("_known_page")
    )
    derived_columns = {
        time_column: truncate_to_seconds(col(time_column)),
        # Filtering on a plain null check would let Spark convert this to an inner join and broadcast the events.
        # Spark cannot estimate how many reads a history explodes into, so it would underestimate their size.
        "in_catalogue": expr("coalesce(page_id = _known_page, false)"),
        **article_age(col("issued_at"), col(time_column)),
    }
    return (
        join_lookup(events, article_features, "page_id")
        .withColumns(derived_columns)
        .drop("_known_page")
    )


def get_publication_gaps(article_reads: DataFrame) -> DataFrame:
    """Return the article's age at each read, excluding reads where it is null or negative."""
    return article_reads.where("coalesce(gap_days >= 0, false)").select(
        *READ_KEYS, *GAP_COLUMNS
    )


def with_category_shares(
    reads: DataFrame,
    categories: Sequence[str] = CATEGORY_COLUMNS,
    fill_zero: bool = False,
    has_hot_readers: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the reader's ``total_reads`` and, per category column, the count and share of this row's value.

    ``count_<column>`` and ``rel_<column>`` are null where the value is null, or 0 with ``fill_zero``. To avoid
    skew, the windows run over counts pre-aggregated by reader and site section, and the result is joined back.
    ``has_hot_readers=False`` runs them directly over the reads and skips the join; use it only after checking
    that no reader is a hot key. ``within`` lists additional columns to partition each reader's counts by.
    """

    def with_counts(df: DataFrame, weight: Column) -> DataFrame:
        def count_reads_by(*columns: str) -> Column:
            return F.sum(weight).over(Window.partitionBy("user_id", *within, *columns))

        counts = {
            f"count_{name}": when(col(name).isNotNull(), count_reads_by(name))
            for name in categories
        }
        # Compute the total first so that the other windows reuse its shuffle by reader.
        return df.withColumn("total_reads", count_reads_by()).withColumns(counts)

    if has_hot_readers:
        section_counts = with_counts(
            _count_reads_by_section(reads, [*within, *categories]), col("count")
        ).drop("count")
        reads_with_counts = join_lookup(
            reads, section_counts, ["user_id", *within, *categories], "inner"
        )
    else:
        reads_with_counts = with_counts(reads, lit(1))
    result = reads_with_counts.withColumns(
        {f"rel_{name}": expr(f"count_{name} / total_reads") for name in categories}
    )
    return (
        result.fillna(0, result.columns[len(reads.columns) :]) if fill_zero else result
    )


def count_by_category(
    events: DataFrame, count_column: str, categories: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count reads or views per reader, ``dimension`` and ``category``, including null categories."""
    # Unlike unpivot, stack preserves partitioning, so all downstream steps reuse one shuffle by reader.
    stack_args = ", ".join(f"'{name}', {name}" for name in categories)
    return (
        _count_reads_by_section(events, categories)
        .repartition("user_id")
        .selectExpr(
            "user_id",
            "count",
            f"stack({len(categories)}, {stack_args}) AS (dimension, category)",
        )
        .groupBy("user_id", "dimension", "category")
        .agg(F.sum("count").alias(count_column))
    )


def with_profile_shares(
    counts: DataFrame, count_column: str, share_column: str
) -> DataFrame:
    """Add each category's share of the reader's total reads or views."""
    total = F.sum(count_column).over(Window.partitionBy("user_id", "dimension"))
    return counts.withColumn(share_column, col(count_column) / total)


def build_interest_profiles(
    reads: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute each reader's read count and share per dimension and non-null category."""
    profiles = with_profile_shares(
        count_by_category(reads, "n_reads", categories), "n_reads", "read_share"
    )
    return profiles.where("category IS NOT NULL")


def _count_reads_by_section(reads: DataFrame, categories: Sequence[str]) -> DataFrame:
    return reads.groupBy("user_id", *categories).count()
