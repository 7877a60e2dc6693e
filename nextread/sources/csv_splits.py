"""Combine the lines of each CSV input split into record fragments within the task that reads them.

A task cannot know whether its split starts inside a quoted field, so it tracks the quote state for both cases. A
fragment ends at a record boundary in either case, or at the end of an Arrow batch. Nearly all are complete records.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, monotonically_increasing_id

from nextread.functions.csv_text import ends_inside_quote
from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

FRAGMENT_SCHEMA = (
    "file_path string, arrived_at timestamp, split bigint, line bigint, value binary, has_text boolean, "
    "starts_inside array<boolean>, inside array<boolean>, ends_record array<bigint>, n_ended array<bigint>"
)


def scan_splits(text_df: DataFrame) -> DataFrame:
    """Return one row per fragment, with arrays indexed by the split's start state (0 outside quotes, 1 inside).

    The arrays hold the fragment's start and end quote states (``starts_inside``, ``inside``), whether it terminates a
    record (``ends_record``) and how many earlier fragments did (``n_ended``). ``line`` orders fragments within a split.
    """
    value = col("value")
    lines = text_df.select(
        expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        value.cast("binary").alias("bytes"),
        (~value.isin("", "\r")).alias("has_text"),
        ends_inside_quote(value).alias("from_outside"),
        ends_inside_quote(concat(lit('"'), value)).alias("from_inside"),
    )
    return lines.mapInArrow(_join_lines, FRAGMENT_SCHEMA).withColumn(
        "value", value.cast("string")
    )


def _join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda batch: (batch["file_path"][0], batch["split"][0]),
    ):
        state = np.array([False, True])
        n_ended = np.zeros(2, np.int64)
        for lines in split_batches:
            has_text, *transitions = (
                np.array(lines[name])
                for name in ("has_text", "from_outside", "from_inside")
            )
            in_quotes = _compute_quote_states(state, *transitions)
            end_indices = np.append(
                np.flatnonzero(~in_quotes[:-1].all(axis=1)), len(lines) - 1
            )
            offsets = np.append(0, end_indices + 1).astype(np.int32)
            ends_record = (
                has_text[end_indices, None] & ~in_quotes[end_indices]
            ).astype(np.int64)
            newline = pa.scalar(b"\n", lines["bytes"].type)
            yield pa.record_batch(
                {
                    **{
                        name: lines[name].take(end_indices)
                        for name in ("file_path", "arrived_at", "split", "line")
                    },
                    "value": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, lines["bytes"]), newline
                    ),
                    "has_text": np.logical_or.reduceat(has_text, offsets[:-1]),
                    "starts_inside": _to_pair_array(
                        np.vstack([state, in_quotes[end_indices[:-1]]])
                    ),
                    "inside": _to_pair_array(in_quotes[end_indices]),
                    "ends_record": _to_pair_array(ends_record),
                    "n_ended": _to_pair_array(
                        n_ended + ends_record.cumsum(axis=0) - ends_record
                    ),
                }
            )
            state = in_quotes[-1]
            n_ended = n_ended + ends_record.sum(axis=0)


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_path", "split")
            )
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield batch.slice(start, end - start)


def _compute_quote_states(
    start_states: np.ndarray, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether each line (row) ends inside a quoted field, for each of the ``start_states`` (column)."""
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(flip_parity)), -1)
    )[:, None]
    return (
        np.where(
            last_reset >= 0, (from_outside != flip_parity)[last_reset], start_states
        )
        != flip_parity[:, None]
    )


def _to_pair_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, 2, np.int32), values.ravel()
    )
