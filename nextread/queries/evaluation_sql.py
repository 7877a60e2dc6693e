"""DuckDB SQL equivalents of the evaluation queries, computed from the raw tables."""

from nextread.queries.prediction_sql import (
    NEWEST_ARTICLES_SQL,
    RECOMMEND_ALL_READERS_SQL,
    champion_scores_sql,
    leaves_sql,
    recommendations_sql,
)
from nextread.queries.profiling_sql import MOST_READ_ARTICLES_SQL
from nextread.queries.training_sql import TEST_ROWS_SQL

_PARSED_HISTORY_PAGES = (
    r"[page FOR page IN string_split_regex(history, '[\s,''\[\]]') IF page <> '']"
)


def _ndcg_sql(scored_sql: str, *group_cols: str) -> str:
    """Build SQL that computes NDCG@10 over ``scored_sql``, grouped by ``group_cols``."""
    partition_keys = "".join(f"{key}, " for key in group_cols)
    return f"""
    SELECT {partition_keys} count(*) AS n_rows,
        coalesce(sum(gain / log2(place + 1)) FILTER (place <= 10), 0) AS dcg,
        coalesce(sum(target / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0) AS ideal_dcg,
        coalesce(dcg / nullif(ideal_dcg, 0), 0) AS ndcg
    FROM (
        SELECT *, avg(target) OVER (PARTITION BY {partition_keys} score) AS gain,
            row_number() OVER (PARTITION BY {partition_keys} true ORDER BY score DESC) AS place,
            row_number() OVER (PARTITION BY {partition_keys} true ORDER BY target DESC) AS ideal_place
        FROM ({scored_sql})
    ) GROUP BY ({", ".join(group_cols)})"""


SCORE_TEST_SET_SQL = f"""
SELECT user_id, read_no, page_id, target, score FROM ({champion_scores_sql(TEST_ROWS_SQL)})
"""

EVALUATE_NDCG_SQL = _ndcg_sql(SCORE_TEST_SET_SQL)

NDCG_PER_READER_SQL = _ndcg_sql(SCORE_TEST_SET_SQL, "user_id")

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH test AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({TEST_ROWS_SQL})
), scored AS MATERIALIZED (
    SELECT model_version::VARCHAR AS model, row_no, user_id, target, sum(leaf_value) AS score
    FROM ({leaves_sql("test")}) JOIN test USING (row_no) GROUP BY ALL
    UNION ALL SELECT 'constant', row_no, user_id, target, 0.5 FROM test
)
SELECT model, mean_score, coalesce(ndcg, 0) AS ndcg, mean_reader_ndcg
FROM (SELECT model_version::VARCHAR AS model FROM ranker_trees UNION SELECT 'constant')
LEFT JOIN (SELECT model, avg(score) AS mean_score FROM scored GROUP BY model) USING (model)
LEFT JOIN ({_ndcg_sql("FROM scored", "model")}) USING (model)
LEFT JOIN (
    SELECT model, avg(ndcg) AS mean_reader_ndcg
    FROM ({_ndcg_sql("FROM scored", "model", "user_id")}) GROUP BY model
) USING (model)
"""

HOLDOUT_GROUND_TRUTH_SQL = """
SELECT user_id, list_sort(list_distinct(flatten(list(pages)))) AS true_pages, len(true_pages)::INT AS n_pages
FROM (
    SELECT user_id, [id FOR id IN regexp_extract_all(coalesce(history, ''), '''([^'']*)''', 1) IF id <> '']
        AS pages
    FROM holdout_reads WHERE user_id IS NOT NULL
) GROUP BY user_id
"""

HIT_DETAILS_PER_READER_SQL = f"""
SELECT user_id, true_pages, coalesce(pages, []) AS recommended_pages, coalesce(cold, false) AS cold_start,
    list_has_any(true_pages, recommended_pages) AS hit
FROM ({HOLDOUT_GROUND_TRUTH_SQL}) LEFT JOIN (
    SELECT user_id, list(page_id ORDER BY place) AS pages, bool_or(cold_start) AS cold
    FROM ({RECOMMEND_ALL_READERS_SQL}) GROUP BY user_id
) USING (user_id)
"""

EVALUATE_HIT_RATE_SQL = f"""
SELECT count(*) AS total_readers, count(*) FILTER (hit) AS hits, hits / greatest(total_readers, 1) AS hit_rate
FROM ({HIT_DETAILS_PER_READER_SQL})
"""

BASELINE_TOP_PAGES_SQL = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(no)))::INT AS place,
    page_id, count(*) AS n_reads
FROM (
    SELECT user_id, unnest(pages) AS page_id, generate_subscripts(pages, 1) AS no
    FROM (SELECT DISTINCT user_id, {_PARSED_HISTORY_PAGES} AS pages FROM reader_histories)
    SEMI JOIN holdout_reads USING (user_id)
) GROUP BY user_id, page_id QUALIFY place <= 10
"""

BASELINE_HIT_RATES_SQL = f"""
WITH truth AS ({HOLDOUT_GROUND_TRUTH_SQL}), shown AS (
    SELECT 'own_history' AS baseline, user_id, true_pages, page_id
    FROM truth JOIN ({BASELINE_TOP_PAGES_SQL}) USING (user_id)
    UNION ALL SELECT 'most_read', user_id, true_pages, page_id FROM truth, ({MOST_READ_ARTICLES_SQL})
    UNION ALL SELECT 'newest', user_id, true_pages, page_id FROM truth, ({NEWEST_ARTICLES_SQL})
)
SELECT baseline, total_readers, count(DISTINCT user_id) FILTER (list_contains(true_pages, page_id)) AS hits,
    hits / greatest(total_readers, 1) AS hit_rate
FROM (SELECT unnest(['own_history', 'most_read', 'newest']) AS baseline, count(*) AS total_readers FROM truth)
LEFT JOIN shown USING (baseline) GROUP BY baseline, total_readers
"""

EXPORT_RELEVANCE_LABELS_SQL = f"""
SELECT user_id, page_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC, no DESC))::INT AS relevance
FROM (
    SELECT user_id, line_no, unnest(pages) AS page_id, generate_subscripts(pages, 1) AS no
    FROM (SELECT *, {_PARSED_HISTORY_PAGES} AS pages FROM holdout_reads WHERE user_id IS NOT NULL)
)
"""

_HOLDOUT_TOP_10_REQUESTS = "SELECT DISTINCT user_id AS wish, user_id, 10 AS max_results, 15 AS min_score FROM holdout_reads"

GRADE_SUBMISSIONS_SQL = f"""
WITH gains AS (
    SELECT user_id, page_id, max(relevance) AS gain,
        row_number() OVER (PARTITION BY user_id ORDER BY max(relevance) DESC) AS ideal_place
    FROM ({EXPORT_RELEVANCE_LABELS_SQL}) GROUP BY user_id, page_id
), listed AS (
    SELECT 'champion' AS submission, user_id, place, page_id FROM ({recommendations_sql(_HOLDOUT_TOP_10_REQUESTS)})
    UNION ALL SELECT 'own_history', user_id, place, page_id FROM ({BASELINE_TOP_PAGES_SQL})
)
SELECT submission, user_id, count(place)::INT AS n_listed, count(gain)::INT AS n_relevant,
    coalesce(sum(gain / log2(place + 1)), 0) AS dcg, ideal_dcg, dcg / ideal_dcg AS ndcg
FROM (
    SELECT unnest(['champion', 'own_history']) AS submission, user_id, sum(gain / log2(ideal_place + 1)) AS ideal_dcg
    FROM gains WHERE ideal_place <= 10 GROUP BY user_id
) LEFT JOIN listed USING (submission, user_id) LEFT JOIN gains USING (user_id, page_id)
GROUP BY submission, user_id, ideal_dcg
"""
