"""Small edge-case tables with nulls, duplicates, ties and malformed data. All readers, texts and addresses are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nextread.columns import MODEL_INPUTS
from nextread.functions.csv_text import BYTE_ORDER_MARK
from nextread.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 1)
START_MILLIS = 1_709_251_200_000
PAGES = [f"page-{i:02}" for i in range(24)] + ["Page-00", "pág", "📰"]
READERS = [f"{i:064x}" for i in range(24)] + ["short", "SHORT", " padded", ""]
NEW_READERS = ["f" * 64, "é" * 64, "é" * 63, "unknown"]
SECTIONS = [
    "aa/north",
    "aa/south/sport",
    "bb/north/sport/ball",
    "sport",
    "arts/film/old",
    "",
    "/arts/",
]
SECTIONS += ["aa/north/arts/aa/north", "aa/north2/arts", "AA/North", "aa/-"]
ISSUED = [
    "2024-02-28",
    "2024-03-01 00:00:00",
    "2024-03-01T21:00:00.999-03:00",
    "2024-03-02 00:00:00Z",
]
ISSUED += [
    "2024-03-05 05:30:00+05:30",
    "1969-12-31 23:59:59.5",
    "2024-02-30",
    "2024-3-1",
    "soon",
    "",
    None,
]
WORDS = ["the", "The", "and", "não", "na\N{COMBINING TILDE}o", "today", "goals", "goal"]
WORDS += ["ﬁlm", "Café", "x1y", "a", "e-mail", "--"]
WORDS += [
    "http://made.up/x",
    "www.made.up",
    "me@made.up",
    "жук",
    "3º",
    "under_score",
    "📰",
    "vote",
    "rain",
    "bank",
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    ", ",
    ".\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    '"',
    "\\",
    "\r\n",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[name], timestamp_utc=False)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(root: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(root / f"{name}.parquet", name, rows)
    return str(root)


def read_table_rows(data_root: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_root, f"{name}.parquet")).to_pylist()


def csv_text(header, rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def random_tree(rng: random.Random, depth: int = 3) -> list[tuple]:
    n_splits = 2**depth - 1
    splits = []
    for node_id in range(n_splits):
        feature = rng.choice(MODEL_INPUTS)
        threshold = rng.choice([0.0, rng.random()])
        splits.append(
            (
                feature,
                threshold,
                rng.random() < 0.5,
                2 * node_id + 1,
                2 * node_id + 2,
                None,
            )
        )
    return splits + [
        (None, None, None, None, None, rng.randrange(-8, 48) / 8)
        for _ in range(n_splits + 1)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    articles = [_make_article(rng, page) for page in PAGES]
    histories = _make_histories(rng)
    aliases = [None, "champion", "Champion"]
    trees = [
        (tree_id, 1 + tree_id // 6, aliases[tree_id // 6], random_tree(rng))
        for tree_id in range(14)
    ]
    requests = [
        (
            request_id,
            START,
            rng.choice([*READERS, *NEW_READERS, None]),
            rng.choice([None, -1, 0, 1, 3, 2**31 - 1]),
            rng.choice([None, -100.0, 15.0, 1000.0]),
        )
        for request_id in range(120)
    ]
    return {
        "articles": articles + articles[:4],
        "reader_histories": histories + histories[::5],
        "page_views": _make_views(rng),
        "holdout_reads": _make_holdout(rng),
        "rec_requests": requests + requests[:10],
        "landing_files": _make_landing_files(rng, histories),
        "ranker_trees": [*trees, (99, 4, "staging", random_tree(rng, 0))],
        "stop_words": [(word, "base") for word in ("the", "the", "and", "não")]
        + [("and", "news"), ("today", "news")],
        "word_lemmas": [
            ("goals", "goal"),
            ("goal", "aim"),
            ("vote", "the"),
            ("rain", "r"),
        ],
    }


def _make_article(rng: random.Random, page: str | None) -> tuple:
    def random_text(n_words: int) -> str | None:
        text = "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n_words)
        )
        return rng.choice([text] * 12 + [None, "", " ", "the, and"])

    url = f"https://portal.example/{rng.choice(SECTIONS)}/noticia/noticia/x.html"
    url = rng.choice(
        [url] * 8 + [None, "https://elsewhere.example/aa/north/noticia/x.html"]
    )
    return (
        page,
        url,
        rng.choice(ISSUED),
        rng.choice(ISSUED),
        random_text(3),
        random_text(20),
        random_text(4),
    )


def _make_histories(rng: random.Random) -> list[tuple]:
    rows = []
    for reader in READERS:
        size = rng.choice([1, 4, 5, 12, 90])
        samplers = (
            lambda: rng.choice([*PAGES[1:], "missing page"]),
            lambda: START_MILLIS
            + rng.randrange(24) * 18_000_000
            + rng.choice([0, 30_000, 90_000, 150_000, 999]),
            lambda: rng.choice([0, "007", 40]),
            lambda: rng.randrange(100_000),
            lambda: rng.choice([0, "12.5", "1454.330"]),
            lambda: rng.randrange(3),
        )
        list_fields = [
            rng.choice([", ", ", ", ",", " , "]).join(
                str(sampler()) for _ in range(size)
            )
            for sampler in samplers
        ]
        user_type = rng.choice(["member", "visitor", "Member", "", None])
        rows.append(
            (
                reader,
                user_type,
                rng.choice([size] * 5 + [None, 0]),
                *list_fields,
                rng.choice([list_fields[1], None]),
            )
        )
    valid_fields = ["page-01, page-02", "1, 2", "0, 0", "5, 5", "1.5, 2", "1, 1"]
    malformed_values = [
        None,
        "1",
        "1, 2,",
        "1, ",
        " ,1",
        "1, x",
        "1, -1",
        "1, 2.",
        "1, 12345678901234",
        "1, ٣",
        "1, 2\n",
        "",
    ]
    for i, value in enumerate(malformed_values * 2):
        list_fields = list(valid_fields)
        list_fields[rng.randrange(6)] = value
        list_fields[5] = list_fields[5] if i % 3 else "1, n/a"
        rows.append((f"damaged-{i:060}", "member", 2, *list_fields, None))
    return [*rows, ("all null", *[None] * 9)]


def _make_views(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    rows = [
        (
            view_id,
            maybe_null(
                rng.choice([READERS[0], rng.choice(READERS), rng.choice(READERS)])
            ),
            maybe_null(rng.choice(["member", "visitor", "Member"])),
            maybe_null(rng.choice([0, 3, 4, 8, 9, 200])),
            maybe_null(rng.choice([*PAGES, "missing page"])),
            maybe_null(
                START
                + timedelta(
                    hours=rng.randrange(0, 120, 4),
                    seconds=rng.choice([0, 0.5, 30, 150]),
                )
            ),
            maybe_null(rng.randrange(3)),
            maybe_null(rng.choice([0, 1_500, 200_000])),
            maybe_null(rng.choice([0.0, 12.5, 300.25])),
            maybe_null(rng.randrange(4)),
            START + timedelta(days=rng.randrange(30)),
        )
        for view_id in rng.sample(range(-500, 500), 500)
    ]
    return [*rows, *rows[:25], (1000, "no values", "rare", *[None] * 7, START)]


def _make_holdout(rng: random.Random) -> list[tuple]:
    def random_serialized_pages() -> str | None:
        pages = rng.choice(["\n ", " ", ", "]).join(
            f"'{page}'" for page in rng.choices(PAGES, k=4)
        )
        return rng.choice(
            [f"[{pages}]"] * 6
            + [None, "[]", "['' 'page-01' 'open]", "['missing page']"]
        )

    readers = [*READERS, *NEW_READERS, None]
    return [
        (7 * line, rng.choice(readers), random_serialized_pages())
        for line in rng.sample(range(99), 70)
    ]


def _make_landing_files(rng: random.Random, histories: list[tuple]) -> list[tuple]:
    files = {}
    sources = {
        "articles": (
            "articles",
            lambda: _make_article(rng, rng.choice([*PAGES[:5], "new page", None])),
        ),
        "histories": (
            "reader_histories",
            lambda: rng.choice([*histories, (None, *histories[0][1:])]),
        ),
    }
    for folder, (table, make_record) in sources.items():
        header = TABLE_SCHEMAS[table].names

        def make_records(make_record=make_record) -> list[tuple]:
            return [make_record() for _ in range(5)]

        contents = {
            "plain.csv": csv_text(header, make_records()),
            "quoted.csv": BYTE_ORDER_MARK
            + csv_text(
                header, make_records(), quoting=csv.QUOTE_ALL, lineterminator="\n\n"
            ),
            "reversed.csv": csv_text(
                header[::-1], [row[::-1] for row in make_records()]
            ).removesuffix("\r\n"),
            "fewer columns.csv": csv_text(
                header[:3], [row[:3] for row in make_records()] + [("x", "y", "2.5")]
            ),
            "more columns.csv": csv_text(
                [*header, "tag"], [(*make_record(), "t"), make_record()[:2]]
            ),
            "long record.csv": csv_text(header, [make_record(), (*make_record(), "")]),
            "cut.csv": csv_text(header, make_records()) + 'id,"cut ""off',
            "header only.csv": csv_text(header, []),
            "empty.csv": "",
            "null.csv": None,
            "upper.CSV": csv_text(header, make_records()),
            "old/nested.csv": csv_text(header, make_records()),
        }
        files |= {f"{folder}/{name}": text for name, text in contents.items()}
    return [
        (path, START + timedelta(hours=rng.randrange(2)), text)
        for path, text in files.items()
    ]
