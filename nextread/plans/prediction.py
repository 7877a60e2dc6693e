"""Prediction jobs: batch recommendations, single-reader recommendations and responses to requests."""

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, get, lit, substring_index, when

from nextread.models.scorer import Scorer
from nextread.operators.recommend import (
    DEFAULT_TOP_K,
    MIN_SCORE,
    READER_ID_LENGTH,
    Recommender,
    collect_in_rank_order,
)
from nextread.operators.responses import build_response_headers, response_lines
from nextread.operators.serving import build_article_features, build_reader_features
from nextread.operators.training_sets import TRAIN
from nextread.plans.features import get_feature_table_name
from nextread.plans.training import get_training_table_name
from nextread.sources.model_store import CHAMPION, ModelSource, load_model
from nextread.sources.scratch import (
    current_scope,
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from nextread.sources.tables import read_table
from nextread.sources.workspace import MissingTableError, Workspace

logger = logging.getLogger(__name__)

RECOMMENDATIONS_TABLE = "prediction/recommendations"
RESPONSES_TABLE = "prediction/responses"
RESPONSE_LINES_TABLE = "prediction/response_lines"


class Service:
    """Serves each request with the model that the alias pointed to at its ``requested_at`` time."""

    def __init__(
        self, workspace: Workspace, models: ModelSource, alias: str = CHAMPION
    ):
        self.workspace = workspace
        self.models = models
        self.alias = alias
        self._known_models: list[Scorer] = []
        self._recommenders: dict[int, Recommender] = {}
        self._scope = current_scope()

    def assign_models(self, requests: DataFrame) -> DataFrame:
        """Add the ``model_no`` and ``model_version`` that will serve each request, based on the promotion history."""
        active_model_no = None
        for promoted_at, model in self.models.reigns(self.alias):
            if model not in self._known_models:
                self._known_models.append(model)
            model_no = lit(self._known_models.index(model))
            active_model_no = (
                when(col("requested_at") >= lit(promoted_at), model_no).otherwise(
                    active_model_no
                )
                if promoted_at
                else model_no
            )
        versions = lit([model.version for model in self._known_models])
        return requests.withColumns(
            {
                "model_no": active_model_no,
                "model_version": get(versions, active_model_no),
            }
        )

    def response_lines(self, assigned_requests: DataFrame) -> DataFrame:
        """Return the recommended articles for requests that already have a model assigned."""
        used_model_nos = [0]
        if len(self._known_models) > 1:
            used_model_nos = [
                row.model_no
                for row in assigned_requests.select("model_no").distinct().collect()
            ] or used_model_nos
        line_dfs = (
            response_lines(
                assigned_requests.where(col("model_no") == model_no),
                self._recommender(model_no),
            )
            for model_no in used_model_nos
        )
        return reduce(DataFrame.unionByName, line_dfs)

    def _recommender(self, model_no: int) -> Recommender:
        if model_no not in self._recommenders:
            model = self._known_models[model_no]
            self._recommenders[model_no] = self._scope.run(
                _build_recommender, self.workspace, model
            )
        return self._recommenders[model_no]


def parse_highest_version(model_version: Column) -> Column:
    """Parse a model's version number: the highest if its trees span several versions, null for the constant scorer."""
    return substring_index(model_version, "+", -1).try_cast("bigint")


def load_candidates(workspace: Workspace) -> DataFrame:
    """Load the candidate articles. Title, URL and timestamp are missing if the article table cannot be read."""
    try:
        articles_df = workspace.read(get_feature_table_name("articles"))
    except (MissingTableError, PySparkException, Py4JJavaError) as error:
        logger.warning("going on without article metadata: %s", error)
        articles_df = None
    return build_article_features(
        workspace.read(get_training_table_name(TRAIN)), articles_df
    )


def load_recommender(
    workspace: Workspace, models: ModelSource, alias: str = CHAMPION
) -> Recommender:
    """Build a recommender from the saved train set and articles, using the model that ``alias`` points to."""
    return _build_recommender(workspace, load_model(models, alias))


def describe_serving(
    workspace: Workspace, models: ModelSource, alias: str = CHAMPION
) -> DataFrame:
    """Return one row with the aliased model's version, tree count and numbers of readers and articles it can score."""
    model = load_model(models, alias)
    return workspace.read(get_training_table_name(TRAIN)).agg(
        lit(model.version).alias("model_version"),
        lit(len(getattr(model, "trees", ()))).alias("n_trees"),
        count_distinct("user_id").alias("n_readers"),
        count_distinct("page_id").alias("n_articles"),
    )


def load_all_readers(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the distinct readers who have a history or appear in the validation file."""
    history_readers_df = read_table(spark, data_root, "reader_histories").select(
        "user_id"
    )
    return (
        history_readers_df.union(
            read_table(spark, data_root, "holdout_reads").select("user_id")
        )
        .dropna()
        .distinct()
    )


@scratch_scope()
def run_prediction_job(
    workspace: Workspace,
    users: DataFrame,
    models: ModelSource,
    alias: str = CHAMPION,
    length: int = DEFAULT_TOP_K,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Write recommendations for each of the distinct ``users``, overwriting the previous output."""
    recommendations_df = load_recommender(workspace, models, alias).recommend(
        users, length, min_score
    )
    return workspace.write(RECOMMENDATIONS_TABLE, recommendations_df)


def recommend_to_reader(
    workspace: Workspace,
    user_id: str,
    models: ModelSource,
    alias: str = CHAMPION,
    length: int = DEFAULT_TOP_K,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row with the reader's ``status``, the model version and the recommendations as parallel arrays.

    The arrays may be empty. The status is ``known`` for readers in the train set, ``cold_start`` for any other
    well-formed ID, and ``unknown`` otherwise. Articles are scored for this reader only.
    """
    model = load_model(models, alias)
    reader_df = workspace.read(get_training_table_name(TRAIN)).where(
        col("user_id") == user_id
    )
    recommender = Recommender(
        build_reader_features(reader_df), load_candidates(workspace), model
    )
    status = (
        "known"
        if not reader_df.isEmpty()
        else "cold_start" if len(user_id) >= READER_ID_LENGTH else "unknown"
    )
    return recommender.recommend(
        create_small_dataframe(workspace.spark, [(user_id,)], "user_id string"),
        length,
        min_score,
    ).agg(
        lit(user_id).alias("user_id"),
        lit(status).alias("status"),
        parse_highest_version(lit(model.version)).alias("model_version"),
        *(
            collect_in_rank_order(column).alias(f"{column}s")
            for column in ("page_id", "score", "title", "url")
        ),
    )


@scratch_scope()
def run_request_job(
    workspace: Workspace,
    requests: DataFrame,
    models: ModelSource,
    alias: str = CHAMPION,
) -> DataFrame:
    """Write and return the response lines. Every request gets a header with the model version, even without lines."""
    service = Service(workspace, models, alias)
    assigned_df = service.assign_models(materialize(requests.distinct(), "requests"))
    lines_df = workspace.write(
        RESPONSE_LINES_TABLE, service.response_lines(assigned_df)
    )
    workspace.write(RESPONSES_TABLE, build_response_headers(assigned_df, lines_df))
    return lines_df


def _build_recommender(workspace: Workspace, model: Scorer) -> Recommender:
    return Recommender(
        build_reader_features(workspace.read(get_training_table_name(TRAIN))),
        load_candidates(workspace),
        model,
    )
