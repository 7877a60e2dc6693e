"""Synthetic test texts, including edge cases and deliberately malformed input. Contains no real data."""

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextread.llm.corpus import TABLE_SCHEMAS
from nextread.sources.scratch import create_small_dataframe

SYLLABLES = {
    "north": [
        "ka",
        "tur",
        "mek",
        "ris",
        "vol",
        "ny",
        "ä",
        "sto",
        "hel",
        "jo",
        "pra",
        "uk",
    ],
    "south": ["la", "mi", "é", "son", "do", "ña", "qui", "be", "ro", "cha", "tis", "u"],
    "east": ["жу", "ка", "ни", "сто", "ля", "во", "дер", "ым", "пра", "ё", "ше", "ти"],
}
COMMON_WORDS = ("the", "of", "and", "a")
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "added",
    "kept",
    "score",
    "n_tokens",
    "n_words",
    "bucket",
    "group_id",
    "starts",
    "spans",
    "count",
    "a.b",
)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        if language == "north" and rng.random() < 0.25:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(random_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 80),
    -1: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "word",
    3: "12345 !!! ###",
    4: "x" * 70_000,
    5: "ab " * 3_000,
    6: "📰 \N{NO-BREAK SPACE}İß\x00 e\N{COMBINING ACUTE ACCENT} 文字 " * 20,
    7: generate_text(2, 90_000),
    8: generate_text(1, 80),
    9: generate_text(1, 80).replace(" ", "\n ") + " <|endoftext|> ",
    2**63 - 1: generate_text(3, 60) + " " + generate_text(1, 80) + " " + "x" * 120,
}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        (doc_id, text, "north", "web", text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["documents"])


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from ``EDGE_CASE_TEXTS``, with extra columns whose names conflict with the operators' own.

    Also appends a duplicate document, a duplicate ID whose text sorts lower, and an all-null row.
    """
    extra_rows = [
        (8, EDGE_CASE_TEXTS[8], "north", "web", 0),
        (2, "a lesser text", None, None, None),
        (None,) * 5,
    ]
    docs = documents(spark, EDGE_CASE_TEXTS).union(
        create_small_dataframe(spark, extra_rows, TABLE_SCHEMAS["documents"])
    )
    return docs.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


# The text of each row returned by ``make_edge_case_documents``, in order.
EDGE_CASE_ROW_TEXTS = [
    *EDGE_CASE_TEXTS.values(),
    EDGE_CASE_TEXTS[8],
    "a lesser text",
    None,
]
