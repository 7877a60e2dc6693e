"""DuckDB reference SQL for the streaming outputs once all input is processed, defined over the raw tables."""

from nextread.queries.engagement_sql import AGED_VIEWS_SQL, ORDERED_VIEWS_SQL
from nextread.queries.features_sql import day_period_sql, profiles_sql
from nextread.queries.prediction_sql import ANSWER_REQUESTS_SQL

STREAM_VIEW_FEATURES_SQL = f"""
SELECT view_id, user_id, page_id, (isodow(viewed_at) >= 6) IS TRUE AS is_weekend,
    {day_period_sql("viewed_at")} AS day_period, local_state, local_region, theme_main, theme_sub,
    gap_days, (gap <= 86400) IS TRUE AS within_one_day
FROM ({AGED_VIEWS_SQL}) WHERE in_catalogue
"""

STREAM_VISIT_GAPS_SQL = f"""
SELECT view_id, user_id, viewed_at, minutes_since_last
FROM ({ORDERED_VIEWS_SQL}) WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
"""

STREAM_CATEGORY_PROFILES_SQL = f"""
WITH counted AS (SELECT * FROM ({AGED_VIEWS_SQL}) WHERE in_catalogue AND user_id IS NOT NULL)
{profiles_sql("counted", "n_views", "view_share")}
"""

STREAM_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', viewed_at) AS hour_start, count(*) AS n_views,
    sum(coalesce(time_on_page, 0))::BIGINT AS total_time
FROM (SELECT DISTINCT * FROM page_views) WHERE viewed_at IS NOT NULL GROUP BY ALL
"""

STREAM_ANSWER_REQUESTS_SQL = f"""
SELECT request_id, user_id, coalesce(pages, []) AS page_ids, cold IS TRUE AS cold_start, best_score
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests) LEFT JOIN (
    SELECT request_id, list(page_id ORDER BY place) AS pages, bool_or(cold_start) AS cold,
        max(score) AS best_score
    FROM ({ANSWER_REQUESTS_SQL}) GROUP BY request_id
) USING (request_id)
"""


def _responses_sql(alias: str, predicate: str) -> str:
    """Build SQL for the responses to requests matching ``predicate``, using the model with the given alias."""
    return f"""
    SELECT request_id, user_id,
        (SELECT max(model_version) FROM ranker_trees WHERE model_alias = '{alias}') AS model_version,
        page_ids, cold_start, best_score
    FROM ({STREAM_ANSWER_REQUESTS_SQL.replace("'champion'", repr(alias))})
    SEMI JOIN (FROM rec_requests WHERE {predicate}) USING (request_id)"""


STREAM_CHAMPION_HANDOVER_SQL = f"""
{_responses_sql("champion", "requested_at < '2024-04-16'")}
UNION ALL {_responses_sql("staging", "requested_at >= '2024-04-16'")}
"""
