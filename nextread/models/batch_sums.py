"""Tree aggregation for iterative model fitting: sum a fixed-size array over all rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of partial sums merged per task, and the maximum collected to the driver.
FAN_IN = 32


class BatchSums:
    """Cache a materialized table for repeated aggregation.

    Recovering from a lost executor only requires rereading its partitions of the table.
    """

    def __init__(self, df: DataFrame):
        self.rows = df.persist()
        self.n_tasks = df.rdd.getNumPartitions()

    def close(self) -> None:
        self.rows.unpersist()

    def total(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all batches, first within each partition and then by tree reduction."""
        partials = self.rows.mapInArrow(
            lambda batches: _sum_and_serialize(map(batch_fn, batches)), "sum binary"
        )
        sums = collect_merged(partials, self.n_tasks, _merge_partial_sums)
        return sum(
            (np.frombuffer(serialized).reshape(shape) for serialized in sums),
            np.zeros(shape),
        )


def collect_merged(
    partials: DataFrame, n_partitions: int, merge: Callable
) -> list[bytes]:
    """Tree-reduce one binary value per partition with ``merge`` on the executors, and collect at most ``FAN_IN``."""
    while n_partitions > FAN_IN:
        n_partitions = -(-n_partitions // FAN_IN)
        partials = partials.repartition(n_partitions).mapInArrow(merge, partials.schema)
    return [value for (value,) in partials.collect()]


def _sum_and_serialize(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sum": [total.astype(np.float64).tobytes()]})


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_and_serialize(
        np.frombuffer(serialized.as_py())
        for batch in batches
        for serialized in batch["sum"]
    )
