"""DuckDB reference SQL for the engagement queries, run against the raw tables."""

from nextread.queries.features_sql import CATALOGUE_SQL, SCALED_TARGET_SQL
from nextread.queries.training_sql import summary_sql

ORDERED_VIEWS_SQL = """
SELECT *, row_number() OVER reader - 1 AS step_no,
    coalesce(epoch_us(viewed_at) - epoch_us(lag(viewed_at) OVER reader), 0) AS pause,
    pause / 3600000000 AS hours_since_last, round_even(pause / 60000000, 0)::BIGINT AS minutes_since_last
FROM (SELECT DISTINCT * FROM page_views)
WINDOW reader AS (PARTITION BY user_id ORDER BY viewed_at NULLS LAST, view_id)
"""

AGED_VIEWS_SQL = f"""
SELECT *, floor(epoch(viewed_at)) - epoch(issued_at) AS gap, floor(gap / 86400)::INT AS gap_days
FROM ({ORDERED_VIEWS_SQL}) LEFT JOIN (SELECT *, true AS in_catalogue FROM ({CATALOGUE_SQL})) USING (page_id)
"""

_ROBUST_TARGET = """
    (raw_score - median(raw_score) OVER ())
    / coalesce(nullif(quantile_cont(raw_score, 0.75) OVER () - quantile_cont(raw_score, 0.25) OVER (), 0), 1)
"""

READER_AGGREGATES_SQL = f"""
SELECT user_id, count(*) AS n_views,
    avg(time_on_page) AS mean_time, coalesce(sum(time_on_page), 0)::BIGINT AS sum_time,
    max(time_on_page) AS max_time,
    avg(number_of_clicks) AS mean_clicks, coalesce(sum(number_of_clicks), 0)::BIGINT AS sum_clicks,
    max(number_of_clicks) AS max_clicks,
    avg(scroll_percentage) AS mean_scroll, coalesce(sum(scroll_percentage), 0) AS sum_scroll,
    avg(page_visits_count) AS mean_visits, coalesce(sum(page_visits_count), 0)::BIGINT AS sum_visits,
    avg(hours_since_last) AS mean_hours_since_last, max(hours_since_last) AS max_hours_since_last
FROM ({ORDERED_VIEWS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

VIEW_ENGAGEMENT_RATIOS_SQL = """
SELECT view_id, user_id,
    number_of_clicks / (page_visits_count + 1e-5) AS clicks_per_visit,
    time_on_page / (page_visits_count + 1e-5) AS time_per_visit,
    if(number_of_clicks > 0, scroll_percentage / number_of_clicks, 0) AS scroll_per_click,
    if(history_size > 8, 1, 0) AS large_history,
    avg(time_on_page) FILTER (user_id IS NOT NULL) OVER (PARTITION BY user_id) AS reader_mean_time,
    avg(number_of_clicks) FILTER (user_id IS NOT NULL) OVER (PARTITION BY user_id) AS reader_mean_clicks
FROM (SELECT DISTINCT * FROM page_views)
"""

COMPOSITE_COLD_START_SQL = """
SELECT view_id, user_id,
    (sum(coalesce(time_on_page, 0)) OVER (PARTITION BY user_id))::BIGINT AS reader_total_time,
    (history_size <= 3 OR page_visits_count <= 1 OR page_visits_count IS NULL OR reader_total_time <= 600000)
        IS TRUE AS cold_start
FROM (SELECT DISTINCT * FROM page_views) WHERE user_id IS NOT NULL
"""

READING_SEQUENCE_SQL = f"""
SELECT view_id, user_id, step_no, page_id, viewed_at, hours_since_last
FROM ({ORDERED_VIEWS_SQL}) WHERE user_id IS NOT NULL
"""

VIEWS_WITH_ARTICLES_SQL = """
SELECT view_id, user_id, page_id, page IS NOT NULL AS in_catalogue, url, title, caption
FROM (SELECT DISTINCT * FROM page_views) LEFT JOIN (SELECT DISTINCT * FROM articles) ON page = page_id
"""

ROBUST_READER_TARGET_SQL = f"""
SELECT *, {_ROBUST_TARGET} AS target
FROM (
    SELECT user_id,
        coalesce(sum(number_of_clicks), 0) + 1.5 * coalesce(sum(time_on_page), 0)::DOUBLE / 500
        + avg(scroll_percentage) + 2 * ln(1 + coalesce(sum(page_visits_count), 0))
        - avg(minutes_since_last) / 20 AS raw_score
    FROM ({ORDERED_VIEWS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

ROBUST_TARGET_DISTRIBUTION_SQL = f"""
WITH labelled AS (
    SELECT DISTINCT view_id, target FROM page_views JOIN ({ROBUST_READER_TARGET_SQL}) USING (user_id)
), bins AS (
    SELECT unnest(range(50))::INT AS bin_no, coalesce(min(target), 0) AS low,
        coalesce(nullif((max(target) - low) / 50, 0), 1) AS width
    FROM labelled
)
SELECT bin_no, low + bin_no * width AS lower_edge, count(target) AS n_views
FROM bins LEFT JOIN labelled ON least(floor((target - low) / width), 49) = bin_no GROUP BY ALL
"""

ROBUST_VIEW_TARGET_SQL = f"""
SELECT *, {_ROBUST_TARGET} AS target
FROM (
    SELECT view_id, user_id, page_id,
        (number_of_clicks + time_on_page / 500 + scroll_percentage - minutes_since_last / 50)
        / (1 + gap_days) AS raw_score
    FROM ({AGED_VIEWS_SQL}) WHERE user_id IS NOT NULL AND viewed_at >= issued_at
)
"""

DOCUMENTED_VIEW_TARGET_SQL = f"""
SELECT *, {SCALED_TARGET_SQL} AS target
FROM (
    SELECT view_id, greatest(0,
        (
            coalesce(number_of_clicks, 0) + 1.5 * coalesce(time_on_page, 0)::DOUBLE / 1000
            + coalesce(scroll_percentage, 0)
            - if(user_id IS NULL OR viewed_at IS NULL, 60, minutes_since_last) / 60
        ) * (coalesce(history_size, 130) / 130) / (1 + if(gap_days >= 0, gap_days, 50) / 50)
    ) AS raw_score
    FROM ({AGED_VIEWS_SQL})
)
"""

GAP_SUMMARY_SQL = f"""
WITH gaps AS (
    SELECT gap_days, gap / 3600 AS gap_hours, gap / 60 AS gap_minutes FROM ({AGED_VIEWS_SQL}) WHERE gap >= 0
) {summary_sql("gaps", ["gap_days", "gap_hours", "gap_minutes"])}
"""
