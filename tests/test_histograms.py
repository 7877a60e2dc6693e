from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from nextread.models import boosting
from nextread.models.trees import predict_tree


@pytest.mark.parametrize(("max_regions", "n_passes"), [(512, 1), (1, 4)])
def test_per_tree_histograms_share_one_pass_within_region_limit(
    monkeypatch, max_regions, n_passes
):
    monkeypatch.setattr(boosting, "MAX_REGIONS", max_regions)
    rng = np.random.default_rng(2)
    codec = boosting.BlockCodec(dict.fromkeys("abc"), ())
    block = np.zeros(900, codec.dtype)
    block["bins"], block["label"] = rng.integers(0, 8, (900, 3)), rng.normal(size=900)
    blocks = SimpleNamespace(
        total=lambda map_fn, shape: sum(map(map_fn, codec.pack([block]))).reshape(shape)
    )
    trees, histograms = [], []
    for _ in range(4):
        for tree, histogram in zip(trees, histograms, strict=True):
            tree.add_level(histogram)
        trees.append(boosting._GrowingTree("abc", boosting.BoostingSettings()))
        with patch.object(np, "bincount", wraps=np.bincount) as bincount:
            histograms = boosting._compute_leaf_histograms(
                blocks, codec, boosting.SquaredError(), trees, 8
            )

    assert sum(len(call.args) > 1 for call in bincount.call_args_list) == 3 * n_passes
    for tree, histogram in zip(trees, histograms, strict=True):
        expected = np.zeros_like(histogram)
        for row, leaf in zip(
            block,
            np.broadcast_to(predict_tree(tree.nodes, codec.inputs(block)), 900),
            strict=True,
        ):
            for feature_index, bin_index in enumerate(row["bins"]):
                expected[:, leaf, feature_index, bin_index] += row["label"], 1, 1
        np.testing.assert_allclose(histogram, expected, atol=1e-9)
