"""Run streaming queries with checkpoint recovery and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, date_format, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nextread.session import apply_default_settings
from nextread.sources.batch_table import BatchTable
from nextread.sources.scratch import scratch_scope, temporary_copy
from nextread.sources.workspace import Workspace

# Use RocksDB to keep deduplication state on disk rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and table layout settings for a stream.

    Without an ``interval``, such as "5 minutes", the stream processes all available data and stops. Tables used for
    lookups are hash-partitioned into ``n_buckets`` by user or page. The bucket count cannot change once a table has rows.
    """

    interval: str | None = None
    n_buckets: int = 4
    batches_per_snapshot: int = BatchTable.batches_per_snapshot


@dataclass(frozen=True)
class RunningStream:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: BatchTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def deduplicate_locally(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID within each Arrow record batch, without a shuffle.

    Streaming deduplication has no map-side step, so a burst of retries would otherwise all be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID, with no watermark. The state stores only the IDs and is partitioned by them."""
    return deduplicate_locally(df, id_column).dropDuplicates([id_column])


def stream_output_table(
    workspace: Workspace,
    name: str,
    schema: StructType | str,
    settings: StreamSettings,
    keys: Sequence[str] = (),
    *,
    bucket_by: str | None = None,
    day_of: str | None = None,
) -> BatchTable:
    """Return the workspace table ``streams/<name>``. If ``keys`` are given, batches are upserted on them.

    If ``bucket_by`` is set, the table is partitioned by a hash of that column, plus the date of ``day_of`` if given.
    """
    suffix = f"of{settings.n_buckets}"

    def build_partition_key() -> Column:
        bucket = concat(pmod(xxhash64(bucket_by), settings.n_buckets), lit(suffix))
        return (
            concat_ws("-", date_format(day_of, "yyyyMMdd"), bucket)
            if day_of
            else bucket
        )

    table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path = workspace.path(f"streams/{name}")
    table = BatchTable(
        workspace.spark,
        path,
        table_schema,
        keys,
        bucket_by and build_partition_key,
        settings.batches_per_snapshot,
    )
    if bucket_by and not all(partition.endswith(suffix) for partition in table.parts()):
        raise ValueError(f"{path} was not written with {settings.n_buckets} buckets")
    return table


def start_stream(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its ID.

    On restart, Spark replays the unfinished batch with the same ID, which a ``BatchTable`` commits only once.
    Each batch is first written to scratch storage, so streaming state is updated once no matter how often
    ``write_batch`` scans it. This also lets ``write_batch`` run in the workspace's session: the streaming session
    has adaptive query execution disabled, so its joins could not split skewed keys. Any data that ``write_batch``
    materializes is deleted after the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(
            workspace.spark, batch_df, name
        ) as materialized_df, scratch_scope():
            write_batch(materialized_df, batch_id)

    apply_default_settings(df.sparkSession, STATE_SETTINGS)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", workspace.path(f"checkpoints/{name}")
    ).start()
