"""Ground truth from the holdout set, which stores each reader's subsequent reads as stringified lists of page IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    explode_outer,
    posexplode,
    size,
    sort_array,
)

from nextread.functions.lists import listed_ids, quoted_ids
from nextread.operators.ordering import with_sequence


def get_holdout_readers(holdout: DataFrame) -> DataFrame:
    """Return the distinct readers in the holdout set."""
    return holdout.select("user_id").dropna().distinct()


def get_ground_truth_reads(holdout: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``page_id``) pairs. A row with no pages yields a null ``page_id``."""
    pages = explode_outer(quoted_ids(col("history"))).alias("page_id")
    return holdout.where("user_id IS NOT NULL").select("user_id", pages).distinct()


def collect_ground_truth(reads: DataFrame) -> DataFrame:
    """Aggregate each reader's ground-truth reads into a sorted array for reports. Metrics do not need this step."""
    pages = reads.groupBy("user_id").agg(
        sort_array(collect_list("page_id")).alias("true_pages")
    )
    return pages.withColumn("n_pages", size("true_pages"))


def relevance_labels(holdout: DataFrame) -> DataFrame:
    """Return one row per listed page, with relevance 1 for the reader's last page and 1 more for each earlier one."""
    lines = holdout.where("user_id IS NOT NULL AND history IS NOT NULL").select(
        "user_id", "line_no", listed_ids(col("history")).alias("pages")
    )
    reversed_lines = with_sequence(
        lines, ["user_id"], [bitwise_not("line_no")], weight=size("pages")
    )
    return (
        reversed_lines.withColumn("highest", col("preceding") + size("pages"))
        .select("user_id", "highest", posexplode("pages").alias("index", "page_id"))
        .select(
            "user_id",
            "page_id",
            (col("highest") - col("index")).cast("int").alias("relevance"),
        )
    )
