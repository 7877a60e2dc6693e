"""Helpers that run only the upstream stages a query needs, writing their output to scratch space."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nextread.operators.articles import parse_catalogue
from nextread.operators.histories import build_typed_reads
from nextread.operators.training_sets import TRAIN, split_reads
from nextread.plans.features import (
    FEATURE_INPUT_TABLES,
    FeaturePlan,
    get_feature_table_name,
)
from nextread.plans.training import split_features, write_groups, write_sets
from nextread.session import run_concurrently
from nextread.sources.deliveries import is_csv_in, parse_files
from nextread.sources.scratch import scratch_scope
from nextread.sources.tables import read_checked_table, read_table
from nextread.sources.workspace import Workspace


def build_feature_plan(spark: SparkSession, data_root: str) -> FeaturePlan:
    """Build the feature plan for all readers with the default settings."""
    loaders = {
        name: partial(read_checked_table, spark, data_root, name)
        for name in FEATURE_INPUT_TABLES
    }
    histories, articles = run_concurrently(spark, loaders).values()
    return FeaturePlan(build_typed_reads(histories), parse_catalogue(articles))


def parse_landing_files(spark: SparkSession, data_root: str, folder: str) -> DataFrame:
    """Parse the CSV files in one folder of ``landing_files``."""
    return parse_files(
        read_table(spark, data_root, "landing_files").where(is_csv_in(folder))
    )


@scratch_scope()
def with_final_table(
    spark: SparkSession, data_root: str, *, with_articles: bool = False
) -> Workspace:
    """Create a workspace containing the final feature table and, optionally, the article table."""
    workspace = Workspace.temporary(spark)
    plan = build_feature_plan(spark, data_root)
    extra_tables = (
        {get_feature_table_name("articles"): plan.articles()} if with_articles else {}
    )
    workspace.write_all({get_feature_table_name("final"): plan.final(), **extra_tables})
    return workspace


def create_training_workspace(
    spark: SparkSession, data_root: str, *, with_articles: bool = False
) -> Workspace:
    """Create a workspace containing the encoder, the train and test sets, and the train set's ranking groups."""
    workspace = with_final_table(spark, data_root, with_articles=with_articles)
    train_df, _ = write_sets(workspace, split_features(workspace))
    write_groups(workspace, TRAIN, train_df)
    return workspace


@scratch_scope()
def with_set(spark: SparkSession, data_root: str, subset: str) -> Workspace:
    """Create a workspace containing the encoder and either the train or the test set."""
    workspace = Workspace.temporary(spark)
    write_sets(
        workspace, split_reads(build_feature_plan(spark, data_root).final()), [subset]
    )
    return workspace


def create_serving_workspace(plan: FeaturePlan) -> Workspace:
    """Create a workspace containing the prediction inputs: the train set and the article table."""
    workspace = Workspace.temporary(plan.reads.sparkSession)
    writes = {
        "train": partial(write_sets, workspace, split_reads(plan.final()), [TRAIN]),
        "articles": partial(
            workspace.write, get_feature_table_name("articles"), plan.articles()
        ),
    }
    run_concurrently(workspace.spark, writes)
    return workspace
