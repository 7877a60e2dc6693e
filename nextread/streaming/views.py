"""Streaming jobs on the page view log. Redelivered rows are deduplicated and late rows are never dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_trunc

from nextread.columns import CATEGORY_COLUMNS
from nextread.functions.times import day_period, is_weekend
from nextread.operators.articles import filter_viewed_articles, parse_catalogue
from nextread.operators.interests import (
    count_by_category,
    with_article_features,
    with_profile_shares,
)
from nextread.operators.views import total
from nextread.sources.scratch import create_small_dataframe
from nextread.sources.workspace import Workspace
from nextread.streaming.runner import (
    RunningStream,
    StreamSettings,
    deduplicate_stream,
    start_stream,
    stream_output_table,
)

PROFILE_KEYS = ("user_id", "dimension", "category")
PROFILE_SCHEMA = "user_id string, dimension string, category string, n_views bigint, view_share double"

# Returns the current raw articles, e.g. a stored catalogue's ``read``. Called for every micro-batch. Views that
# arrive before their article are dropped; ``live_catalogue`` retains and corrects those.
ArticleLoader = Callable[[], DataFrame]


def deduplicate_views(views: DataFrame, *columns: str) -> DataFrame:
    """Select ``view_id`` and the given columns, keeping the first row to arrive for each ``view_id``."""
    return deduplicate_stream(views.select("view_id", *columns), "view_id")


def start_view_features(
    views: DataFrame,
    articles: ArticleLoader,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Start a stream that appends views of known articles with time features, categories and article age."""
    deduped_views = deduplicate_views(
        views.where("page_id IS NOT NULL"), "user_id", "page_id", "viewed_at"
    )
    empty_views = create_small_dataframe(workspace.spark, [], deduped_views.schema)
    table = stream_output_table(
        workspace,
        "view_features",
        view_features(empty_views, articles()).schema,
        settings,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(view_features(batch, articles()), batch_id)

    return RunningStream(
        start_stream(deduped_views, workspace, "view_features", write_batch, settings),
        table,
    )


def start_category_profiles(
    views: DataFrame,
    articles: ArticleLoader,
    workspace: Workspace,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Maintain view counts and shares per reader, dimension and category. Each batch reads only its readers' buckets.

    Rows with a null category are retained because they count toward the reader's total.
    """
    deduped_views = deduplicate_views(
        views.where("user_id IS NOT NULL AND page_id IS NOT NULL"),
        "user_id",
        "page_id",
        "viewed_at",
    )
    table = stream_output_table(
        workspace,
        "category_profiles",
        PROFILE_SCHEMA,
        settings,
        PROFILE_KEYS,
        bucket_by="user_id",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(
            compute_profile_updates(
                batch, articles(), table.read(batch_id, table.parts_of(batch))
            ),
            batch_id,
        )

    return RunningStream(
        start_stream(
            deduped_views, workspace, "category_profiles", write_batch, settings
        ),
        table,
    )


def start_hourly_activity(
    views: DataFrame, workspace: Workspace, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Maintain view counts and total reading time per event-time hour; late rows update the hour they belong to."""
    hourly_totals = (
        deduplicate_views(
            views.where("viewed_at IS NOT NULL"), "viewed_at", "time_on_page"
        )
        .groupBy(date_trunc("hour", "viewed_at").alias("hour_start"))
        .agg(count("*").alias("n_views"), total("time_on_page").alias("total_time"))
    )
    table = stream_output_table(
        workspace, "hourly_activity", hourly_totals.schema, settings, ["hour_start"]
    )
    return RunningStream(
        start_stream(
            hourly_totals, workspace, "hourly_activity", table.commit, settings
        ),
        table,
    )


def view_features(batch: DataFrame, articles: DataFrame) -> DataFrame:
    """Return views of known articles, enriched with time features, categories and article age."""
    viewed_at = col("viewed_at")
    matched_views = with_article_features(
        batch, parse_catalogue(filter_viewed_articles(articles, batch)), "viewed_at"
    ).where("in_catalogue")
    return matched_views.select(
        "view_id",
        "user_id",
        "page_id",
        is_weekend(viewed_at).alias("is_weekend"),
        day_period(viewed_at).alias("day_period"),
        *CATEGORY_COLUMNS,
        "gap_days",
        "within_one_day",
    )


def compute_profile_updates(
    batch: DataFrame, articles: DataFrame, stored_profiles: DataFrame
) -> DataFrame:
    """Recompute the full profile of each reader in the batch, since one new view changes all of a reader's shares."""
    new_counts = count_by_category(view_features(batch, articles), "n_views")
    existing_counts = stored_profiles.join(
        batch.select("user_id").distinct(), "user_id", "left_semi"
    ).select(*new_counts.columns)
    counts = (
        new_counts.union(existing_counts)
        .groupBy(*PROFILE_KEYS)
        .agg(F.sum("n_views").alias("n_views"))
    )
    return with_profile_shares(counts, "n_views", "view_share")
