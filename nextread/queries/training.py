"""Queries for train/test set preparation, feature selection and training the two rankers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextread.columns import MODEL_INPUTS
from nextread.models.boosting import BoostedTrees
from nextread.models.lambdarank import GAIN_SCALES, LambdaRank
from nextread.operators.statistics import describe
from nextread.operators.training_sets import SUBSETS, TEST, TRAIN, split_reads
from nextread.plans.training import (
    LISTWISE_SETTINGS,
    run_experiment,
    run_selection_job,
    run_training_job,
    run_training_set_job,
    get_training_table_name,
    write_encoder,
    write_groups,
)
from nextread.queries.upstream import (
    build_feature_plan,
    create_training_workspace,
    with_final_table,
    with_set,
)
from nextread.session import run_concurrently
from nextread.sources.model_store import STAGING
from nextread.sources.scratch import materialize
from nextread.sources.workspace import Workspace


def prepare_training_sets(spark: SparkSession, data_root: str) -> DataFrame:
    """Build the frequency-encoded train and test sets, excluding cold-start readers."""
    return run_training_set_job(with_final_table(spark, data_root))


def frequency_encoder(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit the frequency encoder on the train set and return its mapping after a JSON round trip."""
    return write_encoder(
        Workspace.temporary(spark), _split_article_reads(spark, data_root)
    ).mapping


def ranking_group_sizes(spark: SparkSession, data_root: str) -> DataFrame:
    """Count rows per reader in the train and test sets, validating the counts against each set's size."""
    workspace = Workspace.temporary(spark)
    split_df = materialize(
        _split_article_reads(spark, data_root).select("subset", "user_id"), "split"
    )
    writes = {
        name: partial(
            write_groups, workspace, name, split_df.where(col("subset") == name)
        )
        for name in SUBSETS
    }
    groups = run_concurrently(spark, writes)
    return groups[TRAIN].unionByName(groups[TEST])


def training_feature_summary(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each feature and the target in the train set."""
    return describe(
        with_set(spark, data_root, TRAIN).read(get_training_table_name(TRAIN)),
        [*MODEL_INPUTS, "target"],
    )


def select_features_by_correlation(spark: SparkSession, data_root: str) -> DataFrame:
    """Compute pairwise absolute correlations and flag the second feature of any pair above 0.9 as redundant."""
    return run_selection_job(with_set(spark, data_root, TRAIN), "correlation")


def select_features_by_anova(spark: SparkSession, data_root: str) -> DataFrame:
    """Rank features by ANOVA F-value against the target and select the top ten."""
    return run_selection_job(with_set(spark, data_root, TRAIN), "univariate")


def train_ranker(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit boosted trees that predict engagement, save them as the champion model and score the test set."""
    return run_training_job(create_training_workspace(spark, data_root))


def train_listwise_ranker(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit boosted trees that rank each reader's articles by engagement, and score the test set."""
    estimator = BoostedTrees(LambdaRank("linear"), LISTWISE_SETTINGS)
    return run_training_job(
        create_training_workspace(spark, data_root), estimator, STAGING
    )


def run_ranking_experiment(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the listwise ranker's test scores for exponential and linear gains, saving each run with its NDCG."""
    runs = {
        gain: BoostedTrees(LambdaRank(gain), LISTWISE_SETTINGS) for gain in GAIN_SCALES
    }
    return (
        run_experiment(create_training_workspace(spark, data_root), runs)
        .withColumnRenamed("run", "gain_scale")
        .drop("page_id")
    )


def _split_article_reads(spark: SparkSession, data_root: str) -> DataFrame:
    """Split article reads into train and test rows, skipping shares and targets since only counts are needed."""
    return split_reads(
        build_feature_plan(spark, data_root).article_reads().where("in_catalogue")
    )
