import pytest
from pyspark.sql.functions import avg

from nextread.operators.metrics import ndcg
from nextread.plans.training import _compute_mean_reader_ndcg
from tests.support import final_plan


def test_mean_ndcg_shuffles_by_user_id_once(spark):
    predictions = spark.range(0, 600, numPartitions=3).selectExpr(
        "string(id % 40) AS user_id",
        "id div 40 + 1 AS read_no",
        "id % 7 AS target",
        "pmod(hash(id), 5) AS score",
    )
    mean_ndcg = _compute_mean_reader_ndcg(predictions)
    assert final_plan(mean_ndcg).count("Exchange hashpartitioning(user_id") == 1
    assert mean_ndcg.first()[0] == pytest.approx(
        ndcg(predictions, ["user_id"]).agg(avg("ndcg")).first()[0]
    )
