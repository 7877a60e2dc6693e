"""DuckDB reference SQL for the exact profiling queries, defined over the raw tables."""

from nextread.columns import TEXT_FIELDS
from nextread.sources.schemas import PAGE_VIEWS

DUPLICATE_KEYS_SQL = """
SELECT source_table, key_value, count(*) AS n_rows
FROM (
    SELECT 'reader_histories', user_id FROM reader_histories UNION ALL SELECT 'articles', page FROM articles
) AS ids(source_table, key_value)
GROUP BY ALL HAVING n_rows > 1
"""

TIMESTAMP_COPY_CHECK_SQL = """
SELECT (timestamp_history = timestamp_history_new) IS TRUE AS is_equal, count(*) AS n_rows
FROM reader_histories GROUP BY ALL
"""

HISTORY_SIZE_EXAMPLES_SQL = """
SELECT history_size, count(*) OVER (PARTITION BY history_size) AS n_readers, user_id, user_type, history
FROM (SELECT DISTINCT * FROM reader_histories) WHERE history_size IS NOT NULL
QUALIFY user_id = min(user_id) OVER (PARTITION BY history_size)
"""

HISTORY_TIMES_AS_TEXT_SQL = """
SELECT *, min(list_min(read_times)) OVER () AS oldest_read, max(list_max(read_times)) OVER () AS newest_read
FROM (
    SELECT DISTINCT user_id, [
        strftime(epoch_ms(try_cast(element AS BIGINT)), '%Y-%m-%d %H:%M:%S')
        FOR element IN string_split(coalesce(timestamp_history, ''), ',')
        IF regexp_full_match(element, ' *[0-9]{1,13} *')
    ] AS read_times
    FROM reader_histories
)
"""

_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_nulls,
        n_nulls / nullif(count(*), 0) AS null_ratio
    FROM joined""" for name in (*PAGE_VIEWS.names, *TEXT_FIELDS))

JOINED_NULL_RATIOS_SQL = f"""
WITH joined AS (
    FROM (SELECT DISTINCT * FROM page_views) LEFT JOIN (SELECT DISTINCT * FROM articles) ON page = page_id
) {_NULL_COUNTS}
"""

VIEWS_PER_DAY_SQL = """
SELECT viewed_at::DATE AS view_date, count(DISTINCT view_id) AS n_views
FROM page_views WHERE viewed_at IS NOT NULL GROUP BY ALL
"""

VIEWS_BY_HOUR_AND_WEEKDAY_SQL = """
SELECT dimension, bucket, count(DISTINCT view_id) AS n_views
FROM (
    SELECT view_id, unnest(['hour', 'weekday']) AS dimension,
        unnest([strftime(viewed_at, '%H'), dayname(viewed_at)]) AS bucket
    FROM page_views WHERE viewed_at IS NOT NULL AND page_id IS NOT NULL
) GROUP BY ALL
"""

ENGAGEMENT_BY_USER_TYPE_SQL = """
SELECT user_type, count(*) AS n_views,
    avg(number_of_clicks) AS mean_clicks, stddev_samp(number_of_clicks) AS std_clicks,
    avg(time_on_page) AS mean_time, stddev_samp(time_on_page) AS std_time,
    avg(scroll_percentage) AS mean_scroll, stddev_samp(scroll_percentage) AS std_scroll
FROM (SELECT DISTINCT * FROM page_views) WHERE user_type IS NOT NULL GROUP BY user_type
"""

_RANKED_PAGES = """
SELECT (row_number() OVER (ORDER BY count(DISTINCT view_id) DESC, page_id))::INT AS place, page_id,
    count(DISTINCT view_id) AS n_views
FROM page_views WHERE page_id IS NOT NULL GROUP BY page_id
"""

MOST_READ_ARTICLES_SQL = f"""
SELECT DISTINCT place, page_id, n_views, title, caption, body
FROM ({_RANKED_PAGES}) LEFT JOIN articles ON page = page_id WHERE place <= 10
"""

COVIEW_MATRIX_SQL = f"""
WITH audiences AS (
    SELECT page_id, list_distinct(list(user_id)) AS readers
    FROM ({_RANKED_PAGES}) JOIN page_views USING (page_id) WHERE place <= 100 GROUP BY page_id
)
SELECT a.page_id AS page_a, b.page_id AS page_b, len(list_intersect(a.readers, b.readers)) AS n_readers
FROM audiences a, audiences b
"""
