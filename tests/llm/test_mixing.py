import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from nextread.llm.mixing import (
    MixSettings,
    mix_sources,
    build_mixing_schedule,
    compute_source_weights,
)
from nextread.llm.queries import temperature_mixing
from nextread.sources.scratch import create_small_dataframe
from tests.llm.brute_force import split_words
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.support import final_plan, rows_of, to_sorted_tuples

TOKENS = {"web": 900_000, "books": 90_000, None: 10_000}


def weights(spark, **settings) -> list[dict]:
    sources = create_small_dataframe(
        spark, TOKENS.items(), "source string, source_tokens bigint"
    )
    return rows_of(compute_source_weights(sources, MixSettings(**settings)))


def entropy(probabilities) -> float:
    return -sum(p * math.log2(p) for p in probabilities)


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id % 10 < 8 THEN 'web' WHEN id % 50 != 9 THEN 'books' END AS source"
    )
    return spark.range(3_000).selectExpr(
        "id AS doc_id", "repeat('word ', int(id % 37)) AS text", source_expr
    )


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, target_entropy=1.0, max_epochs=100)
    assert entropy(row["weight"] for row in rows) == pytest.approx(1.0, abs=1e-5)
    assert rows[0]["weight"] / rows[1]["weight"] == pytest.approx(
        10 ** rows[0]["exponent"]
    )


def test_max_epochs_caps_upsampling(spark):
    rows = weights(spark, target_entropy=1.5, max_epochs=3)
    assert 2.9999 < max(row["quota"] / row["source_tokens"] for row in rows) <= 3


def test_infeasible_targets_clamp_exponent_or_raise(spark):
    assert weights(spark, target_entropy=0.1)[0]["exponent"] == 1
    assert weights(spark, target_entropy=9, max_epochs=100)[0]["exponent"] == 0
    with pytest.raises(ValueError, match="cannot fill a budget"):
        weights(spark, token_budget=5_000_000)


def test_each_source_fills_its_quota_epoch_by_epoch(skewed):
    settings = MixSettings(token_budget=50_000, block_tokens=500)
    schedule = build_mixing_schedule(skewed, settings).toArrow()
    for source, n_documents in skewed.groupBy("source").count().collect():
        source_rows = sorted(
            (row for row in rows_of(schedule) if row["source"] == source),
            key=lambda row: row["position"],
        )
        quota = source_rows[0]["weight"] * 50_000
        assert sum(row["n_tokens"] for row in source_rows) == pytest.approx(
            quota, abs=37 / 2
        )
        assert sum(
            row["n_tokens"] for row in source_rows if row["position"] < 0.3
        ) == pytest.approx(0.3 * quota, abs=37 / 2)
        assert [row["epoch"] for row in source_rows] == [
            i // n_documents for i in range(len(source_rows))
        ]
        assert len({(row["doc_id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )
        if source is None:
            doc_ids = [row["doc_id"] for row in source_rows]
            assert (
                len(source_rows) > 2 * n_documents
                and doc_ids[:n_documents] != doc_ids[n_documents : 2 * n_documents]
            )
    repartitioned_schedule = build_mixing_schedule(skewed.repartition(5), settings)
    assert to_sorted_tuples(
        repartitioned_schedule, "doc_id", "epoch"
    ) == to_sorted_tuples(schedule, "doc_id", "epoch")


def test_query_counts_words_without_python_udfs(spark, small_root, small_texts):
    schedule = temperature_mixing(spark, small_root)
    assert not any(
        operator in final_plan(schedule)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert all(
        n_tokens == len(split_words(small_texts[doc_id])) + 1
        for doc_id, n_tokens in to_sorted_tuples(schedule, "doc_id", "n_tokens")
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(
        docs, MixSettings(token_budget=2 * len(EDGE_CASE_TEXTS)), n_tokens=lit(None)
    )
    assert mixed.columns == docs.columns
    assert Counter(to_sorted_tuples(mixed, "doc_id", "text")) == dict.fromkeys(
        EDGE_CASE_TEXTS.items(), 2
    )


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(mix_sources(documents(spark, []))) == []
