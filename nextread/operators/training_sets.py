"""Train/test splitting of labelled reads, and the per-reader ranking groups in each subset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    md5,
    substring,
    when,
)

from nextread.operators.sampling import DEFAULT_SEED

TRAIN, TEST = "train", "test"
SUBSETS = (TRAIN, TEST)
TEST_PERCENT = 30


class GroupSizeError(ValueError):
    """Raised when the ranking group sizes do not sum to the dataset's row count."""


def split_reads(
    reads: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Filter out cold-start readers and assign each remaining read to the train or test ``subset``.

    The split hashes each read's key, so assignments stay stable as the data grows.
    """
    digest = md5(concat_ws(":", lit(str(seed)), "user_id", "read_no"))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    subset = when(bucket < test_percent, TEST).otherwise(TRAIN)
    return reads.where(~col("cold_start")).withColumn("subset", subset)


def compute_group_sizes(df: DataFrame) -> DataFrame:
    """Count the rows per subset and reader."""
    return df.groupBy("subset", "user_id").agg(count("*").alias("group_count"))


def check_group_sizes(group_sizes: DataFrame, df: DataFrame) -> int:
    """Return the row count of ``df``, or raise ``GroupSizeError`` if the group sizes do not sum to it."""
    group_total = coalesce(
        F.sum(when(col("user_id").isNotNull(), col("group_count"))), lit(0)
    )
    totals = group_sizes.agg(group_total.alias("grouped")).withColumn(
        "rows", df.agg(count("*")).scalar()
    )
    n_grouped, n_rows = totals.first()
    if n_grouped != n_rows:
        raise GroupSizeError(
            f"the readers' groups hold {n_grouped} rows, but the set has {n_rows}"
        )
    return n_rows
