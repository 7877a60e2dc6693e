"""The feature job: builds the feature tables and the labelled table from raw histories and the catalogue.

Reads are joined to articles once and the result is materialised. Every downstream table is a projection or
an aggregate of it, so features and labels never have to be joined back together.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextread.columns import CATEGORY_COLUMNS, GAP_COLUMNS, READ_KEYS
from nextread.functions.times import article_age
from nextread.functions.urls import UrlLayout
from nextread.operators.articles import filter_read_articles, parse_catalogue
from nextread.operators.few_keys import (
    deduplicate_by_key,
    join_sparse_lookup,
    split_by_candidate_keys,
)
from nextread.operators.histories import (
    COLD_START_THRESHOLD,
    get_rejected_histories,
    build_typed_reads,
)
from nextread.operators.interests import (
    build_interest_profiles,
    get_publication_gaps,
    with_article_features,
    with_category_shares,
)
from nextread.operators.readers import (
    repartition_by_reader,
    find_hot_readers,
    find_short_id_collisions,
    short_id,
)
from nextread.operators.reports import summarize_stages
from nextread.operators.sampling import DEFAULT_SEED, sample_by_rate
from nextread.operators.targets import (
    TARGET_RANGE,
    EngagementWeights,
    compute_engagement_score,
    with_scaled_target,
)
from nextread.plans.ingest import merge_delivery, get_stored_table
from nextread.session import run_concurrently
from nextread.sources.scratch import materialize, scratch_scope
from nextread.sources.tables import read_checked_table
from nextread.sources.workspace import MissingTableError, Workspace

logger = logging.getLogger(__name__)

FEATURE_INPUT_TABLES = ("reader_histories", "articles")
READER_ATTRIBUTE_COLUMNS = ("user_type", "history_size", "cold_start")
READER_CONTEXT_COLUMNS = (*READER_ATTRIBUTE_COLUMNS, "is_weekend", "day_period")


def get_feature_table_name(stage: str) -> str:
    """Return the workspace table name for a stage."""
    return f"features/{stage}"


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for the feature job. Training and prediction require the default ``categories``."""

    sample_rate: float = 1.0
    seed: int = DEFAULT_SEED
    cold_start_threshold: int = COLD_START_THRESHOLD
    target_range: int = TARGET_RANGE
    weights: EngagementWeights = EngagementWeights()
    url_layout: UrlLayout = UrlLayout()
    categories: Sequence[str] = CATEGORY_COLUMNS


class FeaturePlan:
    """Lazily evaluated feature stages derived from typed reads and the parsed catalogue."""

    def __init__(
        self,
        reads: DataFrame,
        catalogue: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self.reads = reads
        self.catalogue = catalogue
        self.settings = settings

    def article_reads(self) -> DataFrame:
        """Return all reads enriched with article features."""
        return with_article_features(
            self.reads, self.catalogue, categories=self.settings.categories
        )

    def score(self) -> DataFrame:
        """Return all reads with article features, replacing the engagement metrics with the engagement score."""
        output_columns = (
            *READ_KEYS,
            *READER_CONTEXT_COLUMNS,
            "read_at",
            "issued_at",
            *self.settings.categories,
            "in_catalogue",
        )
        return self.article_reads().select(
            *output_columns,
            compute_engagement_score(self.settings.weights).alias("raw_score"),
        )

    @cached_property
    def scored_reads(self) -> DataFrame:
        """All reads with article features and engagement scores, materialised for downstream stages."""
        return _materialize_with_article_age(self.score())

    def articles(self) -> DataFrame:
        """Return the parsed articles that have at least one read."""
        return filter_read_articles(self.catalogue, self.scored_reads)

    def gap(self) -> DataFrame:
        """Return the article age for each read that occurred after publication."""
        return get_publication_gaps(self.scored_reads)

    def target(self) -> DataFrame:
        """Return the label for every read."""
        return with_scaled_target(self.scored_reads, self.settings.target_range).select(
            *READ_KEYS, "target"
        )

    def all_features(self) -> DataFrame:
        """Return reads of catalogue articles with every feature and the target, which is scaled over all reads."""
        has_hot_readers = find_hot_readers(self.scored_reads) is not None
        matched_reads = with_scaled_target(
            self.scored_reads, self.settings.target_range
        ).where("in_catalogue")
        return with_category_shares(
            matched_reads, self.settings.categories, has_hot_readers=has_hot_readers
        )

    def projections(self) -> dict[str, tuple[str, ...]]:
        """Return the columns of each stage that is a projection of ``all_features``."""
        categories = self.settings.categories
        count_columns, share_columns = (
            [f"{prefix}_{name}" for name in categories] for prefix in ("count", "rel")
        )
        article_columns = ("issued_at", *categories, *GAP_COLUMNS)
        context_columns = (
            "user_type",
            "is_weekend",
            "day_period",
            "issued_at",
            "read_at",
            "cold_start",
        )
        return {
            "mix": (
                *READ_KEYS,
                *READER_CONTEXT_COLUMNS,
                "read_at",
                *article_columns,
                "total_reads",
                *count_columns,
                *share_columns,
            ),
            "suggested": (*READ_KEYS, *context_columns, *categories, *share_columns),
            "final": (
                *READ_KEYS,
                *context_columns,
                *categories,
                *share_columns,
                "target",
            ),
        }

    def mix(self) -> DataFrame:
        """Return reads of catalogue articles with the article age and the reader's category counts and shares."""
        return self.all_features().select(*self.projections()["mix"])

    def suggested(self) -> DataFrame:
        """Return the candidate features for model training."""
        return self.all_features().select(*self.projections()["suggested"])

    def final(self) -> DataFrame:
        """Return the ``suggested`` features with their label."""
        return self.all_features().select(*self.projections()["final"])


class FullFeaturePlan(FeaturePlan):
    """A ``FeaturePlan`` for jobs that have already persisted their reads and need every stage.

    Joining a large catalogue spreads each reader's rows across partitions. The shuffle for category shares co-locates
    them again before anything is written, so each table stores a reader's id once and per-reader sums reduce map-side.
    """

    @cached_property
    def scored_reads(self) -> DataFrame:
        """All reads with article features, engagement scores and category shares, materialised for downstream stages."""
        readers = self.reads.where("read_no = 1").select(
            "user_id", *READER_ATTRIBUTE_COLUMNS
        )
        fallback_readers = find_short_id_collisions(readers)
        if (hot_readers := find_hot_readers(self.reads)) is not None:
            fallback_readers = fallback_readers.unionByName(hot_readers)
        regular_reads, fallback_reads = split_by_candidate_keys(
            self.reads, fallback_readers, "user_id"
        )
        # Regular reads use a short id in both shuffles; the join back to readers reuses the second one's partitioning.
        short_id_reads = self._with_shares(
            regular_reads.withColumn("user_id", short_id()), are_hot=False
        )
        short_id_reads = short_id_reads.drop(
            *READER_ATTRIBUTE_COLUMNS
        ).withColumnRenamed("user_id", "short_id")
        full_id_reads = short_id_reads.join(
            readers.withColumn("short_id", short_id()).hint("merge"), "short_id"
        ).drop("short_id")
        return _materialize_with_article_age(
            full_id_reads.unionByName(self._with_shares(fallback_reads, are_hot=True))
        )

    def all_features(self) -> DataFrame:
        return with_scaled_target(self.scored_reads, self.settings.target_range).where(
            "in_catalogue"
        )

    def _with_shares(self, reads: DataFrame, are_hot: bool) -> DataFrame:
        scored = FeaturePlan(reads, self.catalogue, self.settings).score()
        scored = scored if are_hot else scored.repartition("user_id")
        return with_category_shares(
            scored,
            self.settings.categories,
            has_hot_readers=are_hot,
            within=["in_catalogue"],
        )


def write_quarantine(workspace: Workspace, histories: DataFrame) -> DataFrame:
    """Quarantine history rows that cannot be parsed into reads, keeping the full row and its rejection reason."""
    return workspace.write(
        get_feature_table_name("quarantine"),
        get_rejected_histories(histories).distinct(),
    )


@scratch_scope()
def write_reads(
    workspace: Workspace,
    histories: DataFrame,
    cold_start_threshold: int = COLD_START_THRESHOLD,
) -> DataFrame:
    """Write the typed reads and quarantine tables, and return the stored reads."""
    reads = build_typed_reads(
        deduplicate_by_key(histories, "user_id"), cold_start_threshold, has_copies=False
    )
    write_tasks = {
        "reads": partial(workspace.write, get_feature_table_name("reads"), reads),
        "quarantine": partial(write_quarantine, workspace, histories),
    }
    return run_concurrently(workspace.spark, write_tasks)["reads"]


def write_profiles(
    workspace: Workspace,
    article_reads: DataFrame,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Compute all interest profiles at once, write one table per dimension and return the combined profiles."""
    profiles = materialize(
        build_interest_profiles(article_reads.where("in_catalogue"), categories),
        "profiles",
    )
    workspace.write_all(
        {
            get_feature_table_name(name): profiles.where(col("dimension") == name)
            for name in categories
        }
    )
    return profiles


def run_feature_job(
    data_root: str, workspace: Workspace, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Run ``write_feature_tables`` on the Parquet tables in ``data_root``. For CSV, run ``convert_csv_inputs`` first."""
    histories, articles = (
        read_checked_table(workspace.spark, data_root, name)
        for name in FEATURE_INPUT_TABLES
    )
    return write_feature_tables(histories, articles, workspace, settings)


def run_refresh_job(
    workspace: Workspace,
    deliveries: Mapping[str, DataFrame],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Merge parsed deliveries, keyed by table name, into the stored histories and catalogue, and rebuild the features.

    Targets are scaled over all reads, and a new article changes the category shares of all its readers, so every table
    is fully rewritten. Returns the final table with each row's history and article source files, where available. The
    merge is idempotent, so an interrupted refresh can be completed by rerunning it.
    """
    merge_tasks = {
        table: partial(merge_delivery, workspace, delivery, table)
        for table, delivery in deliveries.items()
    }
    run_concurrently(workspace.spark, merge_tasks)
    stored_tables = [
        get_stored_table(workspace, table) for table in FEATURE_INPUT_TABLES
    ]
    if missing_paths := [
        table.folder for table in stored_tables if not table.batches()
    ]:
        raise MissingTableError(f"nothing is stored in {', '.join(missing_paths)}")
    histories, articles = (table.read() for table in stored_tables)
    final_features = write_feature_tables(histories, articles, workspace, settings)
    history_files = histories.where("file_path IS NOT NULL").selectExpr(
        "user_id", "file_path AS history_file"
    )
    article_files = articles.where("file_path IS NOT NULL").selectExpr(
        "page AS page_id", "file_path AS article_file"
    )
    return join_sparse_lookup(
        join_sparse_lookup(final_features, history_files, "user_id"),
        article_files,
        "page_id",
    )


@scratch_scope()
def write_feature_tables(
    histories: DataFrame,
    articles: DataFrame,
    workspace: Workspace,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write every feature table, the quarantine table and the run summary, and return the final table."""
    sampled_histories = sample_by_rate(histories, settings.sample_rate, settings.seed)
    reads = write_reads(workspace, sampled_histories, settings.cold_start_threshold)
    plan = FullFeaturePlan(
        reads, parse_catalogue(articles, settings.url_layout), settings
    )
    write_tasks = {
        "projections": partial(_write_projections, workspace, plan),
        "profiles": partial(
            write_profiles,
            workspace,
            repartition_by_reader(plan.scored_reads),
            settings.categories,
        ),
        "articles": partial(
            workspace.write, get_feature_table_name("articles"), plan.articles()
        ),
        "gap": partial(workspace.write, get_feature_table_name("gap"), plan.gap()),
        "target": partial(
            workspace.write, get_feature_table_name("target"), plan.target()
        ),
        "summary": partial(_write_summary, workspace, plan),
    }
    run_concurrently(workspace.spark, write_tasks)
    return workspace.read(get_feature_table_name("final"))


def _materialize_with_article_age(scored: DataFrame) -> DataFrame:
    return materialize(scored, "scored-reads").withColumns(
        article_age(col("issued_at"), col("read_at"))
    )


def _write_projections(workspace: Workspace, plan: FeaturePlan) -> None:
    features = plan.all_features()
    workspace.write_all(
        {
            get_feature_table_name(stage): features.select(*columns)
            for stage, columns in plan.projections().items()
        }
    )


def _write_summary(workspace: Workspace, plan: FeaturePlan) -> None:
    summary = summarize_stages(plan.scored_reads, plan.settings.categories)
    workspace.write(get_feature_table_name("summary"), summary.coalesce(1))
    for row in summary.collect():
        logger.info(
            "stage %s: %s rows, %s readers, %s pages",
            *("no" if value is None else value for value in row),
        )
