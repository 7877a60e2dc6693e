"""DuckDB reference SQL for the content queries that do not require Unicode decomposition."""

from nextread.columns import TEXT_FIELDS

_CLEANED_FIELDS = ", ".join(rf"""
    lower(regexp_replace(
        regexp_replace(coalesce({name}, ''), '[^\pL\pN_]+', ' ', 'g'), '\p{{Nd}}', '', 'g'
    )) AS {name}_cleaned""" for name in TEXT_FIELDS)

CLEAN_ARTICLE_FIELDS_SQL = (
    f"SELECT DISTINCT page AS page_id, {_CLEANED_FIELDS} FROM articles"
)

ARTICLE_KEY_PHRASE_SQL = r"""
WITH tokens AS (
    SELECT page, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS no
    FROM (SELECT DISTINCT page, regexp_extract_all(lower(body), '[\pL\pM]+|[^ ]') AS pieces FROM articles)
), words AS (
    SELECT *, count(*) FILTER (NOT is_word) OVER (PARTITION BY page ORDER BY no) AS phrase
    FROM (
        SELECT *, regexp_matches(token, '[\pL\pM]')
            AND token NOT IN (SELECT word FROM stop_words WHERE word_list = 'base') AS is_word
        FROM tokens
    ) QUALIFY is_word
), phrases AS (
    SELECT page, phrase, string_agg(token, ' ' ORDER BY no) AS key_phrase, sum(degree / frequency) AS score
    FROM (
        SELECT *, sum(size) OVER same AS degree, count(*) OVER same AS frequency
        FROM (SELECT *, count(*) OVER (PARTITION BY page, phrase) AS size FROM words)
        WINDOW same AS (PARTITION BY page, token)
    ) GROUP BY page, phrase
)
SELECT page AS page_id, arg_min(key_phrase, phrase) AS key_phrase, arg_min(score, phrase) AS score
FROM articles LEFT JOIN (
    FROM phrases QUALIFY score >= max(score) OVER (PARTITION BY page) - 1e-9
) USING (page) GROUP BY page
"""
