from unittest.mock import patch

import numpy as np

from nextread.models.boosting import BlockCodec
from nextread.models.lambdarank import LambdaRank, lambda_gradients


def test_presorted_block_gives_same_gradients_without_lexsort():
    rng = np.random.default_rng(3)
    block = np.zeros(500, BlockCodec({}, LambdaRank.extra_fields).dtype)
    block["list_id"], block["row_id"] = np.sort(rng.geometric(0.1, 500) - 5), np.arange(
        500
    )
    block["label"], block["score"] = (
        2.0 ** rng.integers(0, 101, 500) - 1,
        rng.integers(-4, 5, 500) / 4,
    )

    def compute_gradients(rows: np.ndarray) -> np.ndarray:
        rows, gradient_stats = lambda_gradients(rows, block[:0], cutoff=10)
        return gradient_stats[:, rows["row_id"].argsort()]

    expected = compute_gradients(block[rng.permutation(500)])
    with patch.object(
        np, "lexsort", side_effect=AssertionError("sorted by three keys")
    ):
        np.testing.assert_array_equal(compute_gradients(block), expected)
