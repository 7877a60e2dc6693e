"""The LambdaRank objective (Burges, 2010), which optimizes the NDCG of each reader's ranked list.

Swapping two rows changes NDCG@k only if one of them is in the top k. Each row is therefore paired only
with the top k rows of its list, which is exact and linear in the list length. This also allows a very
long list to span multiple blocks: each block receives a copy of the list's top k rows for each scan.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    format_string,
    get,
    lit,
    pmod,
    raise_error,
    xxhash64,
)

from nextread.models.batch_sums import BatchSums, collect_merged
from nextread.models.boosting import BlockCodec, Gradients
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of lists spread across partitions. This bounds the top-k rows that are collected and broadcast.
MAX_SPREAD_LISTS = 10_000
GAIN_SCALES = ("exponential", "linear")


@dataclass
class LambdaRank:
    """Ranking objective that groups rows into lists by ``list_column`` and identifies them by ``row_column``.

    ``gain`` maps labels to relevance gains: "exponential" (2^label - 1), "linear" (label), or a list indexed by label.
    """

    gain: str | Sequence[float] = "exponential"
    list_column: str = "user_id"
    row_column: str = "read_no"
    cutoff: int = 10
    spread_above: int = 20_000
    _has_spread_lists: bool = field(default=False, init=False, repr=False)

    name = "lambdarank"
    extra_fields = (("list_id", "i8"), ("row_id", "i8"), ("spread", "?"))

    def gain_of(self, label: Column) -> Column:
        if not isinstance(self.gain, str):
            missing_gain_error = raise_error(
                format_string("no gain is given for the label %s", label)
            )
            return coalesce(
                get(lit([float(gain) for gain in self.gain]), label.cast("int")),
                missing_gain_error,
            )
        if self.gain not in GAIN_SCALES:
            raise ValueError(
                f"unknown gain {self.gain!r}; give a list or choose from {', '.join(GAIN_SCALES)}"
            )
        return F.pow(lit(2), label) - 1 if self.gain == "exponential" else label

    def start_score(self, mean_label: float) -> float:
        return 0.0

    def arrange(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition and sort by list, salting long lists to spread them evenly over several partitions."""
        rows_per_salt = max(self.spread_above, n_rows // MAX_SPREAD_LISTS)
        keyed_df = df.withColumns(
            {"list_id": xxhash64(self.list_column), "row_id": col(self.row_column)}
        )
        long_lists = (
            keyed_df.groupBy("list_id")
            .count()
            .where(col("count") > rows_per_salt)
            .toArrow()
        )
        self._has_spread_lists = long_lists.num_rows > 0
        salt = pmod("row_id", ceil(col("count") / rows_per_salt))
        return (
            keyed_df.join(
                broadcast(df.sparkSession.createDataFrame(long_lists)),
                "list_id",
                "left",
            )
            .withColumn("spread", col("count").isNotNull())
            .repartition("list_id", salt)
            .sortWithinPartitions("list_id", "row_id")
        )

    @staticmethod
    def cut(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Split records into blocks at list boundaries. Only salted lists may span blocks."""
        remainder = []
        for chunk in filter(len, chunks):
            block = np.concatenate([*remainder, chunk])
            end = (
                len(block)
                if block["spread"][-1]
                else block["list_id"].searchsorted(block["list_id"][-1])
            )
            yield block[:end]
            remainder = [block[end:]]
        yield from remainder

    def gradients(self, blocks: BatchSums, codec: BlockCodec) -> Gradients:
        heads = (
            _collect_spread_list_heads(blocks, codec, self.cutoff)
            if self._has_spread_lists
            else np.zeros(0, codec.dtype)
        )
        return partial(lambda_gradients, heads=heads, cutoff=self.cutoff)


def lambda_gradients(
    block: np.ndarray, heads: np.ndarray, cutoff: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative gradients and Hessians from this block's pairs, for its own rows and remote top-k rows.

    Each pair is assigned to the block containing its lower-ranked row, so it is counted exactly once across blocks.
    """
    rows = _append_remote_heads(block, heads)
    order, ranks = _rank_within_lists(rows, "score")
    discount_by_rank = np.append(1 / np.log2(np.arange(cutoff) + 2), 0.0)
    ranks = np.minimum(ranks, cutoff).astype(np.min_scalar_type(cutoff))
    list_indices = np.cumsum(ranks == 0) - 1
    ideal_labels = rows["label"][_rank_within_lists(rows, "label")[0]]
    ideal_dcg = np.bincount(list_indices, ideal_labels * discount_by_rank[ranks])
    inv_idcg = np.divide(
        1, ideal_dcg, out=np.zeros_like(ideal_dcg), where=ideal_dcg > 0
    )

    # Sort by rank so that the rows at a given rank and all lower-ranked rows form two contiguous slices.
    rank_order = np.argsort(ranks, kind="stable")
    order = order[rank_order]
    list_indices = list_indices[rank_order]
    ranks = ranks[rank_order]
    rows = rows.take(order)
    is_local = order < len(block)
    labels = rows["label"].astype(float)
    half_scores = rows["score"] / 2
    discounts = discount_by_rank[ranks]
    half_inv_idcg = inv_idcg[list_indices] * is_local / 2
    lambdas, hessians = np.zeros((2, len(rows)))
    upper_labels, upper_half_scores = np.zeros((2, len(inv_idcg)))
    for rank, (start, end) in enumerate(
        pairwise(ranks.searchsorted(np.arange(cutoff + 1)))
    ):
        upper_lists = list_indices[start:end]
        lower_lists = list_indices[end:]
        upper_labels[upper_lists], upper_half_scores[upper_lists] = (
            labels[start:end],
            half_scores[start:end],
        )
        label_diff = upper_labels.take(lower_lists) - labels[end:]
        half_delta_ndcg = (
            np.abs(label_diff)
            * (discount_by_rank[rank] - discounts[end:])
            * half_inv_idcg[end:]
        )
        # The probability that a pair is misordered is (1 - sign(label_diff) * margin) / 2.
        margin = np.tanh(upper_half_scores.take(lower_lists) - half_scores[end:])
        pair_lambdas = half_delta_ndcg * (np.sign(label_diff) - margin)
        pair_hessians = half_delta_ndcg * (1 - margin * margin) * 0.5
        lambdas[end:] -= pair_lambdas
        lambdas[start:end] += np.bincount(lower_lists, pair_lambdas, len(inv_idcg))[
            upper_lists
        ]
        hessians[end:] += pair_hessians
        hessians[start:end] += np.bincount(lower_lists, pair_hessians, len(inv_idcg))[
            upper_lists
        ]
    return rows, np.vstack([lambdas, hessians, is_local])


def _append_remote_heads(block: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Append the top-k rows of this block's lists that are stored in other blocks."""
    if not len(heads):
        return block
    key_fields = ["list_id", "row_id"]
    remote = heads[np.isin(heads["list_id"], block["list_id"])]
    remote = remote[
        ~np.isin(
            remote[key_fields],
            block[np.isin(block["row_id"], remote["row_id"])][key_fields],
        )
    ]
    return np.concatenate([block, remote]) if len(remote) else block


def _rank_within_lists(rows: np.ndarray, by: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by (list, ``by`` descending, row) and each sorted row's 0-based rank in its list.

    Blocks are presorted by list and row, so they are ranked with one packed integer key, which is several times faster.
    """
    list_ids = rows["list_id"].copy()
    row_ids = rows["row_id"].copy()
    values = -rows[by]
    positions = np.arange(len(rows))
    bits = len(rows).bit_length()
    is_sorted = np.where(
        list_ids[1:] == list_ids[:-1],
        row_ids[1:] >= row_ids[:-1],
        list_ids[1:] > list_ids[:-1],
    )
    if is_sorted.all() and 3 * bits < 64:
        dense_ranks = np.unique(values, return_inverse=True)[1]
        order = (
            np.sort(
                (_list_starts(list_ids).cumsum() << bits | dense_ranks) << bits
                | positions
            )
            & (1 << bits) - 1
        )
    else:
        order = np.lexsort((row_ids, values, list_ids))
    return order, positions - np.maximum.accumulate(
        positions * _list_starts(list_ids[order])
    )


def _list_starts(list_ids: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(list_ids), bool)
    is_start[1:] = list_ids[1:] != list_ids[:-1]
    return is_start


def _select_list_heads(
    blocks: Iterable[np.ndarray], dtype: np.dtype, cutoff: int
) -> np.ndarray:
    """Return each salted list's top ``cutoff`` rows by score and by label (the latter for its ideal DCG)."""
    heads = np.zeros(0, dtype)
    for block in blocks:
        rows = np.concatenate([heads, block[block["spread"]]])
        top_indices = [
            order[ranks < cutoff]
            for order, ranks in (
                _rank_within_lists(rows, by) for by in ("score", "label")
            )
        ]
        heads = rows[np.union1d(*top_indices)]
    return heads


def _collect_spread_list_heads(
    blocks: BatchSums, codec: BlockCodec, cutoff: int
) -> np.ndarray:
    def merge_heads(
        block_codec: BlockCodec, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return block_codec.pack(
            [_select_list_heads(block_codec.unpack(batches), block_codec.dtype, cutoff)]
        )

    task_heads_df = blocks.rows.mapInArrow(partial(merge_heads, codec), "block binary")
    # The per-task scores already include the pending trees, so don't apply them again.
    merged = collect_merged(
        task_heads_df,
        blocks.n_tasks,
        partial(merge_heads, replace(codec, pending_trees=())),
    )
    return _select_list_heads(
        (np.frombuffer(block, codec.dtype) for block in merged), codec.dtype, cutoff
    )
