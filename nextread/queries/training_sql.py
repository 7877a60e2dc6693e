"""DuckDB reference SQL for the training-set queries, defined over the raw tables."""

from collections.abc import Sequence

from nextread.columns import ENCODED_COLUMNS, MODEL_INPUTS
from nextread.queries.features_sql import BUILD_FEATURE_TABLES_SQL


def summary_sql(table: str, columns: Sequence[str]) -> str:
    """Build SQL for the count, mean, standard deviation, min, max and quartiles of ``columns`` in ``table``."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, count(v) AS n_values, avg(v) AS mean_value,
            stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
            quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {table})""" for name in columns)


_SPLIT_SQL = f"""
SELECT *,
    if(('0x' || md5('42:' || user_id || ':' || read_no)[1:8])::BIGINT % 100 < 30, 'test', 'train') AS subset
FROM ({BUILD_FEATURE_TABLES_SQL}) WHERE NOT cold_start
"""

_FREQUENCY_COLUMNS_SQL = ", ".join(f"""
    CASE WHEN subset = 'test' OR {name} IS NOT NULL THEN
        count({name}) FILTER (subset = 'train') OVER (PARTITION BY {name})
        / greatest(1, count({name}) FILTER (subset = 'train') OVER ())
    END AS {name}_freq""" for name in ENCODED_COLUMNS)

PREPARE_TRAINING_SETS_SQL = f"""
SELECT user_id, read_no, page_id, subset, is_weekend,
    rel_local_state, rel_local_region, rel_theme_main, rel_theme_sub, {_FREQUENCY_COLUMNS_SQL}, target
FROM ({_SPLIT_SQL})
"""

TRAIN_ROWS_SQL = f"SELECT * FROM ({PREPARE_TRAINING_SETS_SQL}) WHERE subset = 'train'"
TEST_ROWS_SQL = f"SELECT * FROM ({PREPARE_TRAINING_SETS_SQL}) WHERE subset = 'test'"

FREQUENCY_ENCODER_SQL = f"""
SELECT column_name, category, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS frequency
FROM ({_SPLIT_SQL}) UNPIVOT (category FOR column_name IN ({", ".join(ENCODED_COLUMNS)}))
WHERE subset = 'train' GROUP BY column_name, category
"""

RANKING_GROUP_SIZES_SQL = f"""
SELECT subset, user_id, count(*) AS group_count,
    (sum(count(*)) OVER (PARTITION BY subset))::BIGINT AS subset_rows
FROM ({_SPLIT_SQL}) GROUP BY subset, user_id
"""

TRAINING_FEATURE_SUMMARY_SQL = f"""
WITH train AS ({TRAIN_ROWS_SQL}) {summary_sql("train", [*MODEL_INPUTS, "target"])}
"""

_INPUTS_CTE = f"""
inputs AS (
    SELECT unnest({list(MODEL_INPUTS)}) AS feature, unnest(generate_series(1, {len(MODEL_INPUTS)})) AS no
), train AS (
    SELECT [{", ".join(f"{name}::DOUBLE" for name in MODEL_INPUTS)}] AS x, target FROM ({TRAIN_ROWS_SQL})
)"""

SELECT_FEATURES_BY_CORRELATION_SQL = f"""
WITH {_INPUTS_CTE}, pairs AS (
    SELECT a.feature AS first_feature, b.feature AS second_feature, a.no AS i, b.no AS j
    FROM inputs a JOIN inputs b ON a.no < b.no
), measured AS (
    SELECT first_feature, second_feature, count(x) AS n_rows,
        if(count(DISTINCT x[i]) > 1 AND count(DISTINCT x[j]) > 1, abs(corr(x[i], x[j])), NULL)
            AS abs_correlation
    FROM pairs LEFT JOIN train ON x[i] + x[j] IS NOT NULL GROUP BY ALL
)
SELECT *,
    coalesce(bool_or(abs_correlation > 0.9) OVER (PARTITION BY second_feature), false) AS second_dropped
FROM measured
"""

SELECT_FEATURES_BY_ANOVA_SQL = f"""
WITH {_INPUTS_CTE}, deviations AS (
    SELECT feature, target, v, avg(v) OVER class AS class_mean, avg(v) OVER (PARTITION BY feature) AS mean,
        v <> min(v) OVER class AS varies
    FROM (SELECT feature, target, coalesce(x[no], 0) AS v FROM inputs, train)
    WINDOW class AS (PARTITION BY feature, target)
), measured AS (
    SELECT feature, count(DISTINCT target) AS c,
        sum((class_mean - mean) ^ 2) AS between_classes, sum((v - class_mean) ^ 2) AS within_classes,
        if(c > 1 AND bool_or(varies), between_classes / (c - 1) / (within_classes / (count(*) - c)), NULL)
            AS f_value
    FROM deviations GROUP BY feature
)
SELECT feature, f_value, (row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature))::INT AS place,
    place <= 10 AS selected
FROM inputs LEFT JOIN measured USING (feature)
"""
