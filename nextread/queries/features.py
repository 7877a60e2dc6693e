"""Queries for the feature job, its individual stages and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nextread.operators.articles import filter_read_articles
from nextread.operators.histories import (
    find_most_active_reader,
    parse_reads_lenient,
    timeline,
    build_typed_reads,
)
from nextread.operators.interests import get_publication_gaps
from nextread.operators.reports import compute_cold_start_shares, summarize_stages
from nextread.operators.sampling import sample_by_rate
from nextread.operators.statistics import compute_histogram
from nextread.operators.targets import TARGET_BINS, TARGET_RANGE
from nextread.plans.features import (
    get_feature_table_name,
    run_feature_job,
    run_refresh_job,
    write_profiles,
    write_quarantine,
    write_reads,
)
from nextread.plans.ingest import start_table
from nextread.queries.upstream import build_feature_plan, parse_landing_files
from nextread.sources.deliveries import ARTICLE_FOLDER, HISTORY_FOLDER
from nextread.sources.tables import read_checked_table, read_table
from nextread.sources.workspace import Workspace

DEVELOPMENT_SAMPLE_RATE = 0.1


def build_feature_tables(spark: SparkSession, data_root: str) -> DataFrame:
    """Run the full feature job and return the final table of features and target per read."""
    return run_feature_job(data_root, Workspace.temporary(spark))


def refresh_feature_tables(spark: SparkSession, data_root: str) -> DataFrame:
    """Refresh the final feature table from history and article landing files, with source file lineage per row."""
    workspace = Workspace.temporary(spark)
    folders = {"reader_histories": HISTORY_FOLDER, "articles": ARTICLE_FOLDER}
    for table in folders:
        start_table(workspace, table, read_checked_table(spark, data_root, table))
    return run_refresh_job(
        workspace,
        {
            table: parse_landing_files(spark, data_root, folders[table])
            for table in folders
        },
    )


def reader_timeline(
    spark: SparkSession, data_root: str, user_id: str | None = None
) -> DataFrame:
    """Return a reader's chronological history with article titles. Defaults to the reader with the most reads."""
    histories = read_checked_table(spark, data_root, "reader_histories")
    reader_id = (
        find_most_active_reader(build_typed_reads(histories))
        if user_id is None
        else user_id
    )
    return timeline(reader_id, histories, read_table(spark, data_root, "articles"))


def validate_histories(spark: SparkSession, data_root: str) -> DataFrame:
    """Quarantine readers with malformed histories and return the reason and invalid column for each."""
    histories = read_checked_table(spark, data_root, "reader_histories")
    return write_quarantine(Workspace.temporary(spark), histories).select(
        "user_id", "reason", "bad_column"
    )


def explode_histories_lenient(spark: SparkSession, data_root: str) -> DataFrame:
    """Explode all histories for exploration, using nulls where strict parsing would reject the reader."""
    return parse_reads_lenient(read_table(spark, data_root, "reader_histories"))


def sample_readers(spark: SparkSession, data_root: str) -> DataFrame:
    """Return a deterministic 10% sample of readers with their full histories, for development."""
    sample = sample_by_rate(
        read_table(spark, data_root, "reader_histories"), DEVELOPMENT_SAMPLE_RATE
    )
    return sample.select("user_id", "user_type", "history_size", "history").distinct()


def prepare_reads(spark: SparkSession, data_root: str) -> DataFrame:
    """Build one typed row per read, with time since the previous read, time features and the cold-start flag."""
    return write_reads(
        Workspace.temporary(spark),
        read_checked_table(spark, data_root, "reader_histories"),
    )


def prepare_articles(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the articles that were read, with parsed timestamps and URL-derived state, region and themes."""
    plan = build_feature_plan(spark, data_root)
    return _written("articles", filter_read_articles(plan.catalogue, plan.reads))


def mix_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Return reads of catalogue articles, with article age and the reader's counts and shares per category."""
    return _written("mix", build_feature_plan(spark, data_root).mix())


def gap_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the time from publication to each read, excluding reads that predate publication."""
    return _written(
        "gap",
        get_publication_gaps(build_feature_plan(spark, data_root).article_reads()),
    )


def category_profiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute each reader's read count and share per state, region, main theme and sub-theme."""
    return write_profiles(
        Workspace.temporary(spark), build_feature_plan(spark, data_root).article_reads()
    )


def suggested_features(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the candidate features for each read: context, categories and the reader's category shares."""
    return _written("suggested", build_feature_plan(spark, data_root).suggested())


def engagement_target(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute an engagement label from 0 to 100 for each read.

    The label combines clicks, time on page, scroll depth, time since the previous read,
    history length and article age.
    """
    return _written("target", build_feature_plan(spark, data_root).target())


def feature_stage_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the rows, readers and pages remaining after each stage of the feature job."""
    return summarize_stages(build_feature_plan(spark, data_root).scored_reads)


def cold_start_share(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute the share of reads by cold-start readers, before and after the catalogue join."""
    reads = build_feature_plan(spark, data_root).article_reads()
    return compute_cold_start_shares(
        reads, {"reads": lit(True), "mix": col("in_catalogue")}
    )


def target_distribution(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute a 50-bin histogram of the engagement label."""
    bins = compute_histogram(
        build_feature_plan(spark, data_root).target(),
        "target",
        TARGET_BINS,
        (0, TARGET_RANGE),
    )
    return bins.selectExpr(
        "bin_no", "int(lower_edge) AS lower_edge", "n_values AS n_reads"
    )


def _written(stage: str, df: DataFrame) -> DataFrame:
    return Workspace.temporary(df.sparkSession).write(get_feature_table_name(stage), df)
