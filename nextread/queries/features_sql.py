"""DuckDB SQL equivalents of the feature queries, computed from the raw tables."""

_LIST_ELEMENT_PATTERNS = {
    "history": r"(?s).+",
    "timestamp_history": "[0-9]{1,13}",
    "number_of_clicks_history": "[0-9]{1,13}",
    "time_on_page_history": "[0-9]{1,13}",
    "scroll_percentage_history": r"[0-9]{1,13}(\.[0-9]+)?",
    "page_visits_count_history": "[0-9]{1,13}",
}
_CATEGORIES = ("local_state", "local_region", "theme_main", "theme_sub")


def parse_timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses a publication or modification string as a timestamp."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""
        CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d([ T]{time_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{time_pattern})?)?')
        THEN try_cast({column}[1:19] AS TIMESTAMP) - to_minutes(
            CASE WHEN regexp_matches({column}, '[+-]\d\d:\d\d$')
            THEN ({column}[-6] || '1')::INT * ({column}[-5:-4]::INT * 60 + {column}[-2:]::INT) ELSE 0 END
        ) END"""


def day_period_sql(timestamp: str) -> str:
    return f"""
        CASE WHEN hour({timestamp}) <= 5 THEN 'dawn' WHEN hour({timestamp}) <= 11 THEN 'morning'
        WHEN hour({timestamp}) <= 17 THEN 'afternoon' WHEN hour({timestamp}) <= 23 THEN 'night' END"""


def profiles_sql(table: str, count_alias: str, share_alias: str) -> str:
    """Build SQL that aggregates ``table`` into counts and shares per reader, dimension and category."""
    return " UNION ALL ".join(
        f"""
        SELECT user_id, '{dimension}' AS dimension, {dimension} AS category, count(*) AS {count_alias},
            count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS {share_alias}
        FROM {table} GROUP BY user_id, {dimension} QUALIFY {dimension} IS NOT NULL"""
        for dimension in _CATEGORIES
    )


SCALED_TARGET_SQL = """
    coalesce(round_even(
        100 * (ln(1 + raw_score) - ln(1 + min(raw_score) OVER ()))
        / nullif(ln(1 + max(raw_score) OVER ()) - ln(1 + min(raw_score) OVER ()), 0), 0
    ), 0)::INT"""

_VALIDATION_ERRORS = " UNION ALL ".join(
    f"""
    SELECT user_id, {index} AS list_no, '{column}' AS bad_column,
        CASE WHEN {column} IS NULL THEN 1
        WHEN len(string_split({column}, ',')) <> len(string_split(history, ',')) THEN 2
        WHEN NOT list_bool_and([regexp_full_match(trim(e, ' '), '{pattern}') FOR e IN string_split({column}, ',')])
        THEN 3 END AS fault
    FROM reader_histories"""
    for index, (column, pattern) in enumerate(_LIST_ELEMENT_PATTERNS.items())
)

VALIDATE_HISTORIES_SQL = f"""
SELECT user_id, ['missing_list', 'uneven_lists', 'bad_value'][fault] AS reason, bad_column
FROM ({_VALIDATION_ERRORS}) WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fault, list_no) = 1
"""


def _lenient_element_sql(column: str, data_type: str) -> str:
    element = f"trim(string_split({column}, ', ')[read_no], ' ')"
    return f"CASE WHEN regexp_full_match({element}, '{_LIST_ELEMENT_PATTERNS[column]}') THEN {element}::{data_type} END"


_LIST_LENGTHS = ", ".join(
    f"len(string_split({column}, ', '))" for column in _LIST_ELEMENT_PATTERNS
)

EXPLODE_HISTORIES_LENIENT_SQL = f"""
SELECT user_id, read_no::INT AS read_no, string_split(history, ', ')[read_no] AS page_id,
    epoch_ms({_lenient_element_sql("timestamp_history", "BIGINT")}) AS read_at,
    {_lenient_element_sql("number_of_clicks_history", "BIGINT")} AS number_of_clicks,
    {_lenient_element_sql("time_on_page_history", "BIGINT")} AS time_on_page,
    {_lenient_element_sql("scroll_percentage_history", "DOUBLE")} AS scroll_percentage,
    {_lenient_element_sql("page_visits_count_history", "BIGINT")} AS page_visits_count
FROM (
    SELECT *, unnest(generate_series(1, greatest(1, {_LIST_LENGTHS}))) AS read_no
    FROM (SELECT DISTINCT * FROM reader_histories)
)
"""

PREPARE_READS_SQL = f"""
WITH elements AS (
    SELECT user_id, generate_subscripts(string_split(history, ','), 1)::INT AS read_no,
        user_type, history_size,
        trim(unnest(string_split(history, ',')), ' ') AS page_id,
        epoch_ms(unnest(string_split(timestamp_history, ','))::BIGINT) AS read_at,
        unnest(string_split(number_of_clicks_history, ','))::BIGINT AS number_of_clicks,
        unnest(string_split(time_on_page_history, ','))::BIGINT AS time_on_page,
        unnest(string_split(scroll_percentage_history, ','))::DOUBLE AS scroll_percentage,
        unnest(string_split(page_visits_count_history, ','))::BIGINT AS page_visits_count
    FROM (SELECT DISTINCT * FROM reader_histories) ANTI JOIN ({VALIDATE_HISTORIES_SQL}) USING (user_id)
)
SELECT *,
    coalesce(round_even(
        (epoch_ms(read_at) - epoch_ms(lag(read_at) OVER (PARTITION BY user_id ORDER BY read_at, read_no)))
        / 60000, 0
    ), 0)::BIGINT AS minutes_since_last,
    (isodow(read_at) - 1)::INT AS read_weekday, hour(read_at)::INT AS read_hour,
    isodow(read_at) >= 6 AS is_weekend, {day_period_sql("read_at")} AS day_period,
    coalesce(history_size < 5, false) AS cold_start
FROM elements
"""

CATALOGUE_SQL = rf"""
WITH sections AS (
    SELECT DISTINCT page AS page_id, url, title,
        {parse_timestamp_sql("issued")} AS issued_at, {parse_timestamp_sql("modified")} AS modified_at,
        nullif(regexp_extract(url, '(?s)portal\.example/(.*?)/noticia', 1), '') AS section,
        nullif(regexp_extract(section, '^[a-z]{{2}}/[a-z-]+'), '') AS location,
        nullif(if(location IS NULL, section, ltrim(replace(section, location, ''), '/')), '') AS theme
    FROM articles
)
SELECT page_id, url, title, issued_at, modified_at,
    string_split(location, '/')[1] AS local_state, string_split(location, '/')[2] AS local_region,
    string_split(theme, '/')[1] AS theme_main, string_split(theme, '/')[2] AS theme_sub
FROM sections
"""

PREPARE_ARTICLES_SQL = (
    f"SELECT * FROM ({CATALOGUE_SQL}) SEMI JOIN ({PREPARE_READS_SQL}) USING (page_id)"
)

BUSIEST_READER_SQL = f"SELECT user_id FROM ({PREPARE_READS_SQL}) GROUP BY ALL ORDER BY count(*) DESC, user_id LIMIT 1"

READER_TIMELINE_SQL = f"""
SELECT user_id, row_number() OVER (ORDER BY read_at, read_no) - 1 AS step_no, read_no, page_id, read_at,
    minutes_since_last, number_of_clicks, time_on_page, scroll_percentage, page_visits_count,
    page IS NOT NULL AS in_catalogue, title, url
FROM ({PREPARE_READS_SQL}) JOIN ({BUSIEST_READER_SQL}) USING (user_id)
LEFT JOIN (SELECT DISTINCT page, title, url FROM articles) ON page = page_id
"""

_CATEGORY_COUNTS = ", ".join(
    f"if({dimension} IS NULL, NULL, count(*) OVER (PARTITION BY user_id, {dimension})) AS count_{dimension}"
    for dimension in _CATEGORIES
)
_CATEGORY_SHARES = ", ".join(
    f"count_{dimension} / total_reads AS rel_{dimension}" for dimension in _CATEGORIES
)

MIX_FEATURES_SQL = f"""
WITH joined AS (
    SELECT * REPLACE (date_trunc('second', read_at) AS read_at),
        floor(epoch(read_at)) - epoch(issued_at) AS gap
    FROM ({PREPARE_READS_SQL}) JOIN ({CATALOGUE_SQL}) USING (page_id)
), counted AS (
    SELECT user_id, read_no, page_id, user_type, history_size, cold_start, is_weekend, day_period,
        read_at, issued_at, local_state, local_region, theme_main, theme_sub,
        floor(gap / 86400)::INT AS gap_days, gap / 3600 AS gap_hours, gap / 60 AS gap_minutes,
        coalesce(gap <= 86400, false) AS within_one_day,
        count(*) OVER (PARTITION BY user_id) AS total_reads, {_CATEGORY_COUNTS}
    FROM joined
)
SELECT *, {_CATEGORY_SHARES} FROM counted
"""

GAP_FEATURES_SQL = f"""
SELECT user_id, read_no, page_id, gap_days, gap_hours, gap_minutes, within_one_day
FROM ({MIX_FEATURES_SQL}) WHERE gap_minutes >= 0
"""

CATEGORY_PROFILES_SQL = (
    f"WITH mix AS ({MIX_FEATURES_SQL}) {profiles_sql('mix', 'n_reads', 'read_share')}"
)

SUGGESTED_FEATURES_SQL = f"""
SELECT user_id, read_no, page_id, user_type, is_weekend, day_period, issued_at, read_at, cold_start,
    local_state, local_region, theme_main, theme_sub,
    rel_local_state, rel_local_region, rel_theme_main, rel_theme_sub
FROM ({MIX_FEATURES_SQL})
"""

ENGAGEMENT_TARGET_SQL = f"""
SELECT user_id, read_no, page_id, {SCALED_TARGET_SQL} AS target
FROM (
    SELECT *, greatest(0,
        (number_of_clicks + 2 * time_on_page / 1000 + 1.5 * scroll_percentage - minutes_since_last / 2 / 60)
        * (coalesce(history_size, 130) / 130) / (1 + coalesce(gap_days, 50) / 50)
    ) AS raw_score
    FROM ({PREPARE_READS_SQL}) LEFT JOIN ({GAP_FEATURES_SQL}) USING (user_id, read_no, page_id)
)
"""

BUILD_FEATURE_TABLES_SQL = f"""
SELECT * FROM ({SUGGESTED_FEATURES_SQL}) JOIN ({ENGAGEMENT_TARGET_SQL}) USING (user_id, read_no, page_id)
"""

_READ_STAGES = {
    "reads": PREPARE_READS_SQL,
    "mix": MIX_FEATURES_SQL,
    "gap": GAP_FEATURES_SQL,
    "target": ENGAGEMENT_TARGET_SQL,
    "final": BUILD_FEATURE_TABLES_SQL,
}
_STAGE_COUNTS = [
    *(
        f"SELECT '{stage}', count(*), count(DISTINCT user_id), count(DISTINCT page_id) FROM ({stage_sql})"
        for stage, stage_sql in _READ_STAGES.items()
    ),
    *(
        f"SELECT '{dimension}', count(*), count(DISTINCT user_id), NULL FROM profiles WHERE dimension = '{dimension}'"
        for dimension in _CATEGORIES
    ),
    f"SELECT 'articles', count(*), NULL, count(DISTINCT page_id) FROM ({PREPARE_ARTICLES_SQL})",
]

FEATURE_STAGE_SUMMARY_SQL = f"""
WITH profiles AS ({CATEGORY_PROFILES_SQL})
SELECT * FROM ({" UNION ALL ".join(_STAGE_COUNTS)}) AS stages(stage, n_rows, n_readers, n_pages)
"""

COLD_START_SHARE_SQL = f"""
SELECT *, round_even(10000 * cold_rows / nullif(n_rows, 0), 0) / 100 AS cold_percent
FROM (
    SELECT 'reads', count(*), count(*) FILTER (cold_start) FROM ({PREPARE_READS_SQL})
    UNION ALL SELECT 'mix', count(*), count(*) FILTER (cold_start) FROM ({MIX_FEATURES_SQL})
) AS stages(stage, n_rows, cold_rows)
"""

TARGET_DISTRIBUTION_SQL = f"""
SELECT bin_no::INT AS bin_no, (2 * bin_no)::INT AS lower_edge, count(target) AS n_reads
FROM range(50) AS bins(bin_no) LEFT JOIN ({ENGAGEMENT_TARGET_SQL}) ON least(target // 2, 49) = bin_no
GROUP BY ALL
"""
