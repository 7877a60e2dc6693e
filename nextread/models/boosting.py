"""Histogram-based gradient-boosted trees, trained on the full dataset with histograms aggregated on the executors.

MLlib's GBT has no ranking objective, rejects nulls and scans the data once per level of each tree.
This implementation pipelines several trees, each one level behind the previous, so every scan completes a tree.
As a result, a tree's upper splits use gradients that are stale by a few trees, while its final splits and
leaf values use current gradients. Lower ``BoostingSettings.max_lag`` to reduce staleness at the cost of more scans.

Rows are stored in blocks: serialized NumPy structured arrays with each feature replaced by its bin index. Nulls map
to the lowest bin and therefore go left at every split, as does the 0 that the encoder assigns to unseen categories.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from nextread.models.batch_sums import BatchSums
from nextread.models.trees import Ensemble, Node, Tree, predict_tree, predict_ensemble
from nextread.session import register_pickle_by_value
from nextread.sources.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

# Blocks are rewritten with updated scores after this many trees, capping the pending trees evaluated per scan.
TREES_PER_REWRITE = 20
# Each task returns a full histogram, so it needs this many rows to amortize the overhead.
MIN_ROWS_PER_TASK = 15_000
# Arrow batches combined into one block, to amortize the fixed cost of tree traversal.
BATCHES_PER_BLOCK = 5
# Trees share a single pass over a block as long as their leaves partition it into at most this many regions.
MAX_REGIONS = 512
# Histogram statistics per leaf, feature and bin: negative gradient, Hessian and row count.
PULL, CURVATURE, ROWS = range(3)

# Maps a block to rows and their per-row statistics: negative gradient, Hessian and row count. The last two may be
# omitted if both are 1 for every row.
Gradients = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``l2_penalty`` shrinks the values of leaves with few rows.

    Splits may use gradients that are stale by up to ``max_lag`` trees. A lag of 0 is standard boosting, with one
    scan per level of each tree; a lag of ``max_depth`` - 1 or more takes one scan per tree.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    max_leaves: int = 31
    min_leaf_rows: int = 20
    l2_penalty: float = 1.0
    n_bins: int = 64
    max_lag: int = 5

    def __post_init__(self):
        if (
            not 3 <= self.n_bins <= 256
            or min(self.n_trees, self.max_depth, self.min_leaf_rows, self.max_lag + 1)
            < 1
        ):
            raise ValueError(
                f"need 3 to 256 bins, no negative lag, and at least one tree, level and row per leaf: {self}"
            )


@dataclass(frozen=True)
class BlockCodec:
    """Serializes rows into blocks and deserializes them, adding the pending trees' predictions to their scores.

    During training, split thresholds are bin indices.
    """

    upper_edges: dict[str, np.ndarray]
    extra_fields: tuple[tuple[str, str], ...]
    pending_trees: tuple[Tree, ...] = ()

    @property
    def dtype(self) -> np.dtype:
        bins_field = ("bins", "u1", (len(self.upper_edges),))
        return np.dtype(
            [("score", "f8"), ("label", "f4"), bins_field, *self.extra_fields]
        )

    def records(self, batch: pa.RecordBatch, score: float) -> np.ndarray:
        """Convert an Arrow batch to binned records initialized with the given score."""
        block = np.zeros(batch.num_rows, self.dtype)
        block["score"] = score
        for name in ("label", *dict(self.extra_fields)):
            block[name] = batch[name].to_numpy(zero_copy_only=False)
        for index, (name, edges) in enumerate(self.upper_edges.items()):
            values = batch[name].to_numpy(zero_copy_only=False)
            block["bins"][:, index] = np.where(
                np.isnan(values), 0, edges.searchsorted(values)
            )
        return block

    def inputs(self, block: np.ndarray) -> dict[str, np.ndarray]:
        return dict(
            zip(self.upper_edges, np.ascontiguousarray(block["bins"].T), strict=True)
        )

    def on_values(self, tree: Tree) -> Tree:
        """Convert the tree's thresholds from bin indices to feature values, using each bin's upper edge."""
        edges = self.upper_edges
        return [
            (
                node._replace(threshold=float(edges[node.feature][node.threshold]))
                if node.feature
                else node
            )
            for node in tree
        ]

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for packed in (value for batch in batches for value in batch["block"]):
            block = np.frombuffer(bytearray(packed.as_buffer()), self.dtype)
            block["score"] += predict_ensemble(self.pending_trees, self.inputs(block))
            yield block

    @staticmethod
    def pack(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [block.tobytes()]})
            for block in blocks
            if len(block)
        )


class Objective(Protocol):
    """Interface for boosting objectives."""

    name: str
    extra_fields: tuple[tuple[str, str], ...]

    def gain_of(self, label: Column) -> Column:
        """Convert a label to the gain used as the training target."""

    def start_score(self, mean_label: float) -> float:
        """Return the base score assigned to every row before the first tree."""

    def arrange(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Add the extra fields and order the rows as required for building blocks."""

    def cut(self, chunks: Iterable[np.ndarray]) -> Iterable[np.ndarray]:
        """Split one task's records into blocks."""

    def gradients(self, blocks: BatchSums, codec: BlockCodec) -> Gradients:
        """Return a function that computes gradients at the current scores."""


class SquaredError:
    """Squared-error regression on the raw label."""

    name = "squared_error"
    extra_fields = ()

    def gain_of(self, label: Column) -> Column:
        return label

    def start_score(self, mean_label: float) -> float:
        return mean_label

    def arrange(self, rows: DataFrame, n_rows: int) -> DataFrame:
        return rows

    def cut(self, chunks: Iterable[np.ndarray]) -> Iterable[np.ndarray]:
        return chunks

    def gradients(self, blocks: BatchSums, codec: BlockCodec) -> Gradients:
        return lambda block: (block, (block["label"] - block["score"])[None])


@dataclass(frozen=True)
class BoostedTrees:
    """Learner for gradient-boosted tree ensembles."""

    objective: Objective = field(default_factory=SquaredError)
    settings: BoostingSettings = BoostingSettings()

    def fit(self, rows: DataFrame, inputs: Sequence[str], label: str) -> Ensemble:
        return fit_boosted_trees(rows, inputs, label, self.objective, self.settings)

    def describe(self) -> dict[str, object]:
        options = {
            name: value
            for name, value in vars(self.objective).items()
            if not name.startswith("_")
        }
        return {
            "objective": self.objective.name,
            "settings": asdict(self.settings) | options,
        }


@scratch_scope()
def fit_boosted_trees(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    objective: Objective,
    settings: BoostingSettings,
) -> Ensemble:
    """Fit ``settings.n_trees`` trees on a materialized table, by default in about ``n_trees + max_depth`` scans."""
    numeric_df = rows.withColumns({name: col(name).cast("double") for name in inputs})
    numeric_df = numeric_df.withColumn("label", objective.gain_of(col(label)))
    n_rows, mean_label = numeric_df.agg(count("*"), avg("label")).first()
    start_score = objective.start_score(mean_label or 0.0)
    codec = BlockCodec(
        _compute_bin_edges(numeric_df, inputs, settings.n_bins), objective.extra_fields
    )
    train_df = objective.arrange(numeric_df, n_rows).select(
        "label", *inputs, *dict(objective.extra_fields)
    )
    blocks = _materialize_blocks(
        train_df,
        n_rows,
        partial(_build_initial_blocks, codec, objective.cut, start_score),
    )

    trees: list[Tree] = []
    active_trees: deque[_GrowingTree] = deque()
    try:
        while len(trees) < settings.n_trees:
            if len(codec.pending_trees) == TREES_PER_REWRITE:
                with closing(blocks):
                    blocks = _materialize_blocks(blocks.rows, n_rows, codec.unpack)
                codec = replace(codec, pending_trees=())
            if (
                len(trees) + len(active_trees) < settings.n_trees
                and len(active_trees) <= settings.max_lag
            ):
                active_trees.append(_GrowingTree(inputs, settings))
            histograms = _compute_leaf_histograms(
                blocks, codec, objective, active_trees, settings.n_bins
            )
            if (n_scanned := histograms[0][ROWS, :, 0].sum()) != n_rows:
                raise RuntimeError(
                    f"a scan covered {n_scanned:.0f} rows, but the table has {n_rows}"
                )
            for tree, histogram in zip(active_trees, histograms, strict=True):
                tree.add_level(histogram)
            if active_trees[0].depth == settings.max_depth:
                trees.append(active_trees.popleft().finish())
                codec = replace(codec, pending_trees=(*codec.pending_trees, trees[-1]))
    finally:
        blocks.close()
    first_tree = [
        node if node.feature else Node(leaf_value=node.leaf_value + start_score)
        for node in trees[0]
    ]
    return Ensemble([codec.on_values(tree) for tree in (first_tree, *trees[1:])])


class _GrowingTree:
    """A tree built one level per scan. Until ``finish`` is called, each leaf's value is its leaf index."""

    def __init__(self, inputs: Sequence[str], settings: BoostingSettings):
        self.inputs = inputs
        self.settings = settings
        self.nodes = [Node(leaf_value=0)]
        self.leaves = [0]
        self.sums: dict[int, np.ndarray] = {}
        self.depth = 0

    def add_level(self, histogram: np.ndarray) -> None:
        """Split the leaves with the highest gain, given a histogram indexed by (statistic, leaf, feature, bin)."""
        left = histogram.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        is_valid_split = (
            np.minimum(left[ROWS], right[ROWS]) >= self.settings.min_leaf_rows
        )
        gains = np.where(
            is_valid_split,
            self._gain(left) + self._gain(right) - self._gain(parent),
            0.0,
        )
        best_gains = gains.max(axis=(1, 2))
        self.sums = {
            node_id: parent[:, leaf, 0, 0] for leaf, node_id in enumerate(self.leaves)
        }
        for leaf in np.argsort(-best_gains, kind="stable")[
            : self.settings.max_leaves - len(self.leaves)
        ]:
            if best_gains[leaf] <= 0:
                break
            feature, split_bin = np.unravel_index(
                gains[leaf].argmax(), gains[leaf].shape
            )
            left_id = len(self.nodes)
            self.nodes[self.leaves[leaf]] = Node(
                self.inputs[feature], int(split_bin), True, left_id, left_id + 1
            )
            self.nodes += [Node(), Node()]
            self.sums[left_id], self.sums[left_id + 1] = (
                side[:, leaf, feature, split_bin] for side in (left, right)
            )
        self.leaves = [
            node_id for node_id, node in enumerate(self.nodes) if node.feature is None
        ]
        for leaf, node_id in enumerate(self.leaves):
            self.nodes[node_id] = Node(leaf_value=leaf)
        self.depth += 1

    def finish(self) -> Tree:
        """Return the tree with each leaf value set to its Newton step scaled by the learning rate."""
        for node_id in self.leaves:
            self.nodes[node_id] = Node(
                leaf_value=float(
                    self.settings.learning_rate * self._newton_step(self.sums[node_id])
                )
            )
        return self.nodes

    def _newton_step(self, sums: np.ndarray) -> np.ndarray:
        return sums[PULL] / np.maximum(
            sums[CURVATURE] + self.settings.l2_penalty, 1e-12
        )

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[PULL] * self._newton_step(sums)


def _compute_bin_edges(
    rows: DataFrame, inputs: Sequence[str], n_bins: int
) -> dict[str, np.ndarray]:
    """Return each feature's upper bin edges: a null bin below the minimum, then approximate quantile bins."""
    quantiles = rows.approxQuantile(
        list(inputs), np.linspace(0, 1, n_bins - 1).tolist(), 0.1 / n_bins
    )
    edges = {}
    for name, feature_quantiles in zip(inputs, quantiles, strict=True):
        values = np.unique(feature_quantiles)
        edges[name] = np.concatenate(
            [
                np.nextafter(values[:1], -np.inf),
                (values[:-1] + values[1:]) / 2,
                [np.inf],
            ]
        )
    return edges


def _build_initial_blocks(
    codec: BlockCodec,
    cut: Callable,
    start_score: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterable[np.ndarray]:
    chunks = (codec.records(batch, start_score) for batch in batches)
    return cut(
        map(np.concatenate, iter(lambda: list(islice(chunks, BATCHES_PER_BLOCK)), []))
    )


def _materialize_blocks(
    rows: DataFrame,
    n_rows: int,
    to_blocks: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
) -> BatchSums:
    blocks_df = rows.mapInArrow(
        lambda batches: BlockCodec.pack(to_blocks(batches)), "block binary"
    )
    return BatchSums(
        materialize(blocks_df, "training-blocks").coalesce(
            n_rows // MIN_ROWS_PER_TASK + 1
        )
    )


def _compute_leaf_histograms(
    blocks: BatchSums,
    codec: BlockCodec,
    objective: Objective,
    active_trees: Sequence[_GrowingTree],
    n_bins: int,
) -> list[np.ndarray]:
    """Compute every active tree's gradient histogram in one scan, indexed by (statistic, leaf, feature, bin)."""
    gradient_fn = objective.gradients(blocks, codec)
    trees = [tree.nodes for tree in active_trees]
    leaf_counts = [len(tree.leaves) for tree in active_trees]
    shape = (3, sum(leaf_counts), len(codec.upper_edges), n_bins)
    offsets = np.cumsum([0, *leaf_counts[:-1]])

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        histograms = np.zeros(shape)
        for rows, stats in map(gradient_fn, codec.unpack([batch])):
            inputs = codec.inputs(rows)
            leaf_ids_by_tree = (predict_tree(tree, inputs) for tree in trees)
            for regions, leaf_map in _assign_regions(
                len(rows), leaf_ids_by_tree, leaf_counts
            ):
                _add_histograms(histograms, regions, leaf_map, inputs.values(), stats)
        return histograms

    return np.split(blocks.total(aggregate_batch, shape), offsets[1:], axis=1)


def _assign_regions(
    n_rows: int, leaf_ids_by_tree: Iterable[np.ndarray], leaf_counts: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each group of trees, yield every row's region ID and a (region, tree) matrix of leaf indices.

    A region is the set of rows that reach the same leaf in every tree of the group. Consecutive trees are similar, so
    they usually all fit in one group. Leaf indices are global across trees; ``leaf_counts`` gives the leaves per tree.
    """
    initial_state = np.zeros(n_rows, np.intp), np.zeros((1, 0), np.intp)
    (regions, leaf_map), offset = initial_state, 0
    for leaf_ids, n_leaves in zip(leaf_ids_by_tree, leaf_counts, strict=True):
        subregions = regions * n_leaves + leaf_ids
        if leaf_map.size and np.count_nonzero(np.bincount(subregions)) > MAX_REGIONS:
            yield regions, leaf_map
            regions, leaf_map = initial_state
            subregions = regions + leaf_ids
        is_used = np.bincount(subregions) > 0
        parent, leaf = np.divmod(np.flatnonzero(is_used), n_leaves)
        regions = (is_used.cumsum() - 1).take(subregions)
        leaf_map = np.column_stack([leaf_map[parent], offset + leaf])
        offset += n_leaves
    yield regions, leaf_map


def _add_histograms(
    histograms: np.ndarray,
    regions: np.ndarray,
    leaf_map: np.ndarray,
    inputs: Iterable[np.ndarray],
    stats: np.ndarray,
) -> None:
    """Aggregate ``stats`` once by region, feature and bin, then add each region to its leaves' histograms in place."""
    n_stats, _, n_features, n_bins = histograms.shape
    region_sums = np.empty((len(leaf_map), n_stats, n_features, n_bins))
    region_offsets = regions * n_bins
    flat_size = len(leaf_map) * n_bins
    for feature, bins in enumerate(inputs):
        flat_indices = region_offsets + bins
        for stat_index, weights in enumerate(stats):
            region_sums[:, stat_index, feature] = np.bincount(
                flat_indices, weights, flat_size
            ).reshape(-1, n_bins)
        if len(stats) == 1:
            region_sums[:, CURVATURE:, feature] = np.bincount(
                flat_indices, minlength=flat_size
            ).reshape(-1, 1, n_bins)
    for leaf in np.unique(leaf_map):
        histograms[:, leaf] += region_sums[(leaf_map == leaf).any(axis=1)].sum(axis=0)
