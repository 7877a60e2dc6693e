"""Brute-force DuckDB SQL equivalents of the prediction queries, computed from the raw tables."""

from nextread.columns import MODEL_INPUTS
from nextread.queries.features_sql import (
    BUSIEST_READER_SQL,
    CATALOGUE_SQL,
    PREPARE_READS_SQL,
)
from nextread.queries.training_sql import TRAIN_ROWS_SQL

_FEATURE_VECTOR = f"[{', '.join(f'{name}::DOUBLE' for name in MODEL_INPUTS)}]"


def leaves_sql(table: str, tree_filter: str = "true") -> str:
    """Build SQL that finds the leaf each row (keyed by ``row_no``) reaches in each tree matching ``tree_filter``."""
    return f"""
    WITH RECURSIVE nodes AS (
        SELECT tree_id, model_version, generate_subscripts(nodes, 1) - 1 AS node_no,
            unnest(nodes, recursive := true)
        FROM ranker_trees WHERE {tree_filter}
    ), walk AS (
        SELECT row_no, tree_id, node_no FROM {table}, nodes WHERE node_no = 0
        UNION ALL
        SELECT row_no, tree_id, if(
            coalesce({_FEATURE_VECTOR}[list_position({list(MODEL_INPUTS)}, feature)] <= threshold, null_left),
            left_node, right_node
        )
        FROM walk JOIN nodes USING (tree_id, node_no) JOIN {table} USING (row_no) WHERE feature IS NOT NULL
    )
    SELECT row_no, model_version, leaf_value
    FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL"""


def champion_scores_sql(input_sql: str) -> str:
    """Build SQL that adds the champion model's ``score`` to each row of ``input_sql``."""
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({input_sql}))
    SELECT numbered.*, coalesce(total, 0.5) AS score
    FROM numbered LEFT JOIN (
        SELECT row_no, sum(leaf_value) AS total
        FROM ({leaves_sql("numbered", "model_alias = 'champion'")}) GROUP BY row_no
    ) USING (row_no)"""


SERVING_ARTICLE_FEATURES_SQL = f"""
SELECT page_id, avg(rel_local_state) AS rel_local_state, avg(rel_local_region) AS rel_local_region,
    avg(rel_theme_main) AS rel_theme_main, avg(rel_theme_sub) AS rel_theme_sub,
    local_state_freq, local_region_freq, theme_main_freq, theme_sub_freq, title, url, issued_at
FROM ({TRAIN_ROWS_SQL}) JOIN ({CATALOGUE_SQL}) USING (page_id) GROUP BY ALL
"""

SERVING_READER_FEATURES_SQL = f"""
SELECT user_id, is_weekend, user_type_freq, day_period_freq,
    count(DISTINCT (is_weekend, user_type_freq, day_period_freq)) OVER (PARTITION BY user_id) AS n_variants
FROM ({TRAIN_ROWS_SQL}) QUALIFY read_no = min(read_no) OVER (PARTITION BY user_id)
"""

SERVING_SUMMARY_SQL = f"""
SELECT * FROM (
    SELECT coalesce(string_agg(DISTINCT model_version, '+' ORDER BY model_version), 'constant') AS model_version,
        greatest(count(*), 1)::INT AS n_trees
    FROM ranker_trees WHERE model_alias = 'champion'
), (SELECT count(DISTINCT user_id) AS n_readers, count(DISTINCT page_id) AS n_articles FROM ({TRAIN_ROWS_SQL}))
"""

_SCORED_CANDIDATES = champion_scores_sql(
    "SELECT * FROM (SELECT DISTINCT * EXCLUDE (user_id, n_variants) FROM readers), candidates"
)
_SCORES = f"""
readers AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY is_weekend, user_type_freq, day_period_freq) AS kind
    FROM ({SERVING_READER_FEATURES_SQL})
), candidates AS MATERIALIZED ({SERVING_ARTICLE_FEATURES_SQL}
), scores AS MATERIALIZED (SELECT kind, page_id, score FROM ({_SCORED_CANDIDATES}))"""


def recommendations_sql(requests_sql: str) -> str:
    """Build SQL that returns ranked recommendations for each request.

    ``requests_sql`` must select ``wish`` (the request key), ``user_id``, ``max_results`` and ``min_score``.
    """
    return f"""
    WITH {_SCORES}, wishes AS ({requests_sql})
    SELECT * FROM (
        SELECT wish, user_id, place, page_id, score, false AS cold_start
        FROM wishes JOIN readers USING (user_id) JOIN (
            SELECT *, row_number() OVER (PARTITION BY kind ORDER BY score DESC, page_id) AS place FROM scores
        ) USING (kind)
        WHERE place <= max_results AND score >= min_score
        UNION ALL
        SELECT wish, user_id, place, page_id, NULL, true
        FROM wishes ANTI JOIN readers USING (user_id) JOIN (
            SELECT page_id, row_number() OVER (ORDER BY issued_at DESC NULLS LAST, page_id) AS place
            FROM candidates
        ) ON place <= max_results
        WHERE length(user_id) >= 64
    ) JOIN candidates USING (page_id)"""


_ALL_READER_REQUESTS = """
SELECT user_id AS wish, user_id, 5 AS max_results, 15 AS min_score
FROM (SELECT user_id FROM reader_histories UNION SELECT user_id FROM holdout_reads)
"""
_REQUESTS = """
SELECT DISTINCT request_id AS wish, user_id, coalesce(max_results, 5) AS max_results,
    coalesce(min_score, 0.3) AS min_score
FROM rec_requests
"""

RECOMMEND_ALL_READERS_SQL = f"""
SELECT user_id, place::INT AS place, page_id, score, cold_start, title, url, issued_at
FROM ({recommendations_sql(_ALL_READER_REQUESTS)})
"""

RECOMMEND_FOR_READER_SQL = f"""
SELECT user_id, CASE
        WHEN user_id IN (SELECT user_id FROM ({TRAIN_ROWS_SQL})) THEN 'known'
        WHEN length(user_id) >= 64 THEN 'cold_start' ELSE 'unknown'
    END AS status,
    (SELECT max(model_version) FROM ranker_trees WHERE model_alias = 'champion') AS model_version,
    coalesce(pages, []) AS page_ids, coalesce(points, []) AS scores, coalesce(heads, []) AS titles,
    coalesce(links, []) AS urls
FROM ({BUSIEST_READER_SQL}) LEFT JOIN (
    SELECT user_id, list(page_id ORDER BY place) AS pages, list(score ORDER BY place) AS points,
        list(title ORDER BY place) AS heads, list(url ORDER BY place) AS links
    FROM ({RECOMMEND_ALL_READERS_SQL}) GROUP BY user_id
) USING (user_id)
"""

ANSWER_REQUESTS_SQL = f"""
SELECT wish AS request_id, place::INT AS place, user_id, page_id, round_even(score * 100, 0) / 100 AS score,
    cold_start, title, url,
    strftime(issued_at, '%Y-%m-%d') AS issued_date, strftime(issued_at, '%H:%M:%S') AS issued_time
FROM ({recommendations_sql(_REQUESTS)})
"""

RECOMMEND_UNREAD_SQL = f"""
WITH {_SCORES}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, page_id))::INT AS place,
    page_id, score
FROM readers JOIN scores USING (kind) ANTI JOIN ({PREPARE_READS_SQL}) USING (user_id, page_id)
WHERE score >= 15 QUALIFY place <= 5
"""

NEWEST_ARTICLES_SQL = f"""
SELECT (row_number() OVER (ORDER BY issued_at DESC NULLS LAST, page_id))::INT AS place,
    page_id, title, url, issued_at
FROM ({CATALOGUE_SQL}) QUALIFY place <= 5
"""

RECOMMEND_COLD_START_SQL = f"""
SELECT * FROM (
    SELECT user_id FROM holdout_reads WHERE length(user_id) >= 64 EXCEPT SELECT user_id FROM reader_histories
), ({NEWEST_ARTICLES_SQL})
"""

UNREAD_ARTICLE_COUNTS_SQL = f"""
SELECT user_id, count(seen) AS n_read, count(page_id) - count(seen) AS n_unread,
    arg_min(page_id, age_rank) FILTER (seen IS NULL) AS newest_unread
FROM (SELECT DISTINCT user_id FROM page_views WHERE user_id IS NOT NULL)
LEFT JOIN (
    SELECT page_id, row_number() OVER (ORDER BY issued_at DESC NULLS LAST, page_id) AS age_rank
    FROM ({CATALOGUE_SQL})
) ON true
LEFT JOIN (SELECT DISTINCT user_id, page_id, true AS seen FROM page_views) USING (user_id, page_id)
GROUP BY user_id
"""

UNREAD_ARTICLES_FOR_READER_SQL = """
SELECT user_id, page AS page_id
FROM articles, (
    SELECT user_id FROM page_views WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(DISTINCT view_id) DESC, user_id LIMIT 1
)
EXCEPT SELECT user_id, page_id FROM page_views
"""
