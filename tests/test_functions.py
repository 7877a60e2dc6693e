from datetime import datetime

import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    repeat,
    split,
    timestamp_seconds,
)

from nextread.functions.lists import (
    DECIMAL_NUMBER,
    IDENTIFIER,
    INTEGER,
    listed_ids,
    quoted_ids,
)
from nextread.functions.text import (
    ascii_lower,
    extract_keyword_candidates,
    light_clean,
    build_bigrams,
    extract_words,
)
from nextread.functions.times import (
    article_age,
    at_time_of_day,
    day_period,
    minutes_between,
    parse_instant,
)
from nextread.functions.urls import UrlLayout
from nextread.operators.articles import parse_catalogue
from nextread.sources.schemas import ARTICLES
from nextread.sources.scratch import create_small_dataframe
from tests.support import rows_of, to_sorted_tuples


@pytest.fixture
def check(spark):
    """Assert that a column function returns the expected output for each input (a value or tuple) in ``cases``."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        columns = [f"c{index}" for index in range(len(inputs[0]))]
        df = create_small_dataframe(
            spark, inputs, ", ".join(f"{name} {data_type}" for name in columns)
        )
        actual = [
            row["result"]
            for row in rows_of(df.select(column_fn(*map(col, columns)).alias("result")))
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_parse_instant_converts_to_utc_and_truncates_to_seconds(check):
    check(
        parse_instant,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2024-03-01 10:20:30": datetime(2024, 3, 1, 10, 20, 30),
            "2024-03-01T10:20:30.9999999999Z": datetime(2024, 3, 1, 10, 20, 30),
            "2024-03-01 22:00:00-03:00": datetime(2024, 3, 2, 1),
            "2024-03-01 00:00:00-00:30": datetime(2024, 3, 1, 0, 30),
            "2024-03-01 00:00:00.5+23:30": datetime(2024, 2, 29, 0, 30),
            "1969-12-31 23:59:59.9": datetime(1969, 12, 31, 23, 59, 59),
        },
    )


def test_parse_instant_returns_null_for_invalid_input(check):
    inputs = [
        "2023-02-29",
        "2024-3-1",
        "2024",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01Z",
        "2024-03-01 10:20",
    ]
    inputs += [
        "2024-03-01 24:00:00",
        "2024-03-01 10:20:30+0300",
        "0000-01-01",
        "now",
        "",
        None,
    ]
    check(parse_instant, dict.fromkeys(inputs))


def test_missing_or_invalid_time_defaults_to_midnight(check):
    check(
        at_time_of_day,
        {
            ("2024-01-01", "10:00:00"): datetime(2024, 1, 1, 10),
            ("2024-01-03", None): datetime(2024, 1, 3),
            ("2024-01-03", "noon"): datetime(2024, 1, 3),
            (None, "15:45:00"): None,
            (None, None): None,
        },
    )


def test_day_periods_change_every_six_hours(check):
    periods = {
        0: "dawn",
        5: "dawn",
        6: "morning",
        11: "morning",
        12: "afternoon",
        17: "afternoon",
    }
    periods |= {18: "night", 23: "night", None: None}
    check(lambda hour: day_period(timestamp_seconds(hour * 3600)), periods, "int")


def test_minutes_round_half_to_even(check):
    start = timestamp_seconds(lit(0))
    minutes = {30: 0, 31: 1, 90: 2, 150: 2, 151: 3}
    check(
        lambda seconds: minutes_between(start, timestamp_seconds(seconds)),
        minutes,
        "int",
    )


def test_article_age_floors_days_and_treats_negative_age_as_within_one_day(check):
    def compute_age_features(minutes):
        features = article_age(
            timestamp_seconds(lit(0)), timestamp_seconds(minutes * 60)
        )
        return array(*(feature.cast("double") for feature in features.values()))

    cases = {
        120: [0, 2, 120, True],
        -30: [-1, -0.5, -30, True],
        0: [0, 0, 0, True],
        1440: [1, 24, 1440, True],
    }
    check(
        compute_age_features,
        cases | {1500: [1, 25, 1500, False], None: [None, None, None, False]},
        "int",
    )


def test_detects_malformed_list_elements(check):
    check(
        IDENTIFIER.is_broken_in,
        {"a, b c": False, "a,,b": True, "a, ": True, "": True, "\t": False},
    )
    check(
        INTEGER.is_broken_in,
        {" 1 ,02": False, "1 2": True, "1.5": True, "1" * 14: True, "1\n": True},
    )
    check(
        DECIMAL_NUMBER.is_broken_in,
        {"1.50, 2": False, "1.": True, ".5": True, "1e3": True},
    )


def test_validating_long_list_does_not_overflow_stack(check):
    check(
        lambda last: DECIMAL_NUMBER.is_broken_in(
            concat(repeat(lit("1.5, "), 10**6), last)
        ),
        {"2": False},
    )


def test_parses_ids_from_stringified_lists(check):
    check(
        quoted_ids,
        {"['a'\n 'b']": ["a", "b"], "['' 'a b', 'open]": ["a b"], "[]": [], None: None},
    )
    check(listed_ids, {"['a'\n 'b']": ["a", "b"], "a, b,c": ["a", "b", "c"], "[]": []})


def test_text_cleaning(check):
    # The URL and email address are fictitious.
    text = "Ação ﬁna, x1y_z e-mail http://made.up me@made.up Жук 3º"
    words = "acao fina xy_z e mail http made up me made up o".split()
    check(lambda raw: extract_words(ascii_lower(raw)), {text: words, None: None})
    check(
        lambda raw: extract_keyword_candidates(ascii_lower(raw)),
        {text: ["acao", "fina", "xy_z", "e-mail"]},
    )
    check(light_clean, {"Ação: 12 ЖУК, I": "ação  жук i", None: ""})
    check(
        lambda text: build_bigrams(split(text, " ")), {"a b c": ["a b", "b c"], "a": []}
    )


def test_parses_categories_from_url_section(spark):
    categories = {
        "aa/north-east/sport/ball/more": ("aa", "north-east", "sport", "ball"),
        "aa/north": ("aa", "north", None, None),
        "aa/north/arts/aa/north": ("aa", "north", "arts", ""),
        "aa/north2/arts": ("aa", "north", "2", "arts"),
        "sport": (None, None, "sport", None),
        "/arts/": (None, None, "", "arts"),
        "AA/north": (None, None, "AA", "north"),
        "": (None, None, None, None),
    }
    rows = [
        (section, f"https://a+b.example/{section}/story/1/story", *[None] * 5)
        for section in categories
    ]
    catalogue = parse_catalogue(
        create_small_dataframe(spark, rows, ARTICLES),
        UrlLayout("a+b.example/", "/story"),
    )
    actual = to_sorted_tuples(
        catalogue, "page_id", "local_state", "local_region", "theme_main", "theme_sub"
    )
    assert {row[0]: row[1:] for row in actual} == categories
