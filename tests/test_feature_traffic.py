from pyspark.sql.functions import pmod, xxhash64

from nextread.operators.articles import parse_catalogue
from nextread.operators.histories import build_typed_reads
from nextread.plans.features import FeaturePlan, FullFeaturePlan, write_feature_tables
from nextread.sources.scratch import materialize
from nextread.sources.workspace import Workspace
from tests.support import assert_same_rows
from tests.traffic import (
    ID_BYTES,
    NO_BROADCASTS,
    make_synthetic_articles,
    make_synthetic_histories,
    measure_shuffle_bytes,
)


def test_feature_job_shuffles_less_than_one_id_per_read(spark, tmp_path, with_settings):
    with_settings(NO_BROADCASTS)
    inputs = (
        make_synthetic_histories(spark, 4_000, "20"),
        make_synthetic_articles(spark),
        Workspace(spark, tmp_path),
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: write_feature_tables(*inputs))
        < 80_000 * ID_BYTES * 2 / 3
    )


def test_category_shares_are_correct_with_hot_keys_and_short_id_collisions(
    spark, monkeypatch
):
    for module in ("nextread.operators.readers", "nextread.plans.features"):
        monkeypatch.setattr(f"{module}.short_id", lambda: pmod(xxhash64("user_id"), 50))
    monkeypatch.setattr("nextread.operators.ordering.MIN_SLICE_ROWS", 30)
    reads = materialize(
        build_typed_reads(
            make_synthetic_histories(spark, 40, "if(id < 4, 90, 1 + id % 9)")
        ),
        "reads",
    )
    catalogue = parse_catalogue(make_synthetic_articles(spark))
    assert_same_rows(
        FullFeaturePlan(reads, catalogue).mix(), FeaturePlan(reads, catalogue).mix()
    )
