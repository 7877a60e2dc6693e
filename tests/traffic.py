"""Helpers for generating synthetic data with long IDs and measuring Spark shuffle write bytes."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nextread.sources.scratch import materialize

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ID_BYTES = 256


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def long_id(id_expr: str) -> str:
    return f"concat(sha2(string({id_expr}), 512), sha2(string(-1 - ({id_expr})), 512))"


def make_synthetic_histories(
    spark: SparkSession, n_readers: int, n_reads_expr: str
) -> DataFrame:
    """Generate reader histories over 60 pages, each sized by ``n_reads_expr``, a SQL expression of the reader's ``id``."""

    def build_list_expr(element_expr: str) -> str:
        return f"array_join(transform(sequence(1, {n_reads_expr}), at -> {element_expr}), ', ')"

    metrics = (
        "number_of_clicks",
        "time_on_page",
        "scroll_percentage",
        "page_visits_count",
    )
    df = spark.range(0, n_readers, numPartitions=2).selectExpr(
        f"{long_id('id')} AS user_id",
        "if(id % 3 = 0, NULL, 'member') AS user_type",
        f"int({n_reads_expr}) AS history_size",
        f"{build_list_expr('pmod(hash(id, at), 60)')} AS history",
        f"{build_list_expr('1700000000000 + at * 60000L')} AS timestamp_history",
        *(
            f"{build_list_expr('pmod(hash(at, id), 9)')} AS {name}_history"
            for name in metrics
        ),
        "string(NULL) AS timestamp_history_new",
    )
    return materialize(df, "histories")


def make_synthetic_articles(spark: SparkSession) -> DataFrame:
    """Generate articles for the first 50 of the 60 pages used in the synthetic histories."""
    return spark.range(0, 50, numPartitions=1).selectExpr(
        "string(id) AS page",
        "format_string('https://portal.example/sp/region-%s/theme-%s/noticia/a.html', id % 3, id % 7) AS url",
        "'A title' AS title",
        "'2023-11-01 10:00:00+00:00' AS issued",
        "'2023-11-01 10:00:00+00:00' AS modified",
    )
