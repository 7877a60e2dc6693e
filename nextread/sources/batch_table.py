"""Parquet tables that are written incrementally in batches and remain readable if a write is interrupted."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from nextread.sources.filesystem import (
    list_committed_ids,
    resolve_hadoop_path,
    is_complete,
    join_path,
    list_files,
)
from nextread.sources.scratch import compressed_writer, create_small_dataframe

BATCH_PREFIX = "batch-"
SNAPSHOT_PREFIX = "snapshot-"
PART_COLUMN = "part"
# Placeholder partition value for unpartitioned tables.
UNPARTITIONED = ""


class PartitionSegment(NamedTuple):
    """One partition of a batch or snapshot. Segments sort from oldest to newest."""

    number: int
    prefix: str
    part: str = UNPARTITIONED


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table with one subfolder per numbered batch. Only committed batches are visible.

    Without ``keys`` the table is append-only. With ``keys``, each key must be unique within a batch and replaces the
    earlier row for that key, so the cost of an upsert scales with the batch size rather than the table size.

    ``part_of`` returns the partition expression. Its values may contain only letters, digits and hyphens, and a key
    must never change partition. Partitions are read and compacted independently: one that spans more than
    ``batches_per_snapshot`` batches is compacted into a snapshot. Superseded segments are deleted one commit later, so
    in-flight reads can finish, and only if this instance wrote them. ``superseded`` lists those left by earlier runs.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    part_of: Callable[[], Column] | None = None
    batches_per_snapshot: int = 20
    _own_layers: set[PartitionSegment] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def batches(self) -> list[int]:
        """Return the numbers of the committed batches that still exist. The latest batch is always retained."""
        return list_committed_ids(self.spark, self.folder, BATCH_PREFIX)

    def parts(self) -> list[str]:
        return sorted(self._live_layers())

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return [row[0] for row in df.select(self.part_of()).distinct().collect()]

    def commit(self, df: DataFrame, batch_no: int) -> None:
        """Commit a batch. Replaying the latest batch is idempotent; a partially written batch is overwritten."""
        written_parts = self._write(df, PartitionSegment(batch_no, BATCH_PREFIX))
        if batch_no < self.batches_per_snapshot:
            return
        self._delete_own_superseded()
        # Exclude the new batch from the snapshot, because replaying it reads the table's previous state.
        prior_segments = self._live_layers(batch_no, written_parts)
        parts_to_compact = [
            part
            for part, segments in prior_segments.items()
            if sum(segment.prefix == BATCH_PREFIX for segment in segments)
            >= self.batches_per_snapshot
        ]
        if parts_to_compact:
            segment_groups = [
                [
                    segment
                    for segment in prior_segments[part]
                    if self.keys or segment.prefix == BATCH_PREFIX
                ]
                for part in parts_to_compact
            ]
            self._write(
                self._read_layers(segment_groups),
                PartitionSegment(batch_no - 1, SNAPSHOT_PREFIX),
            )

    def read(
        self, before: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or selected partitions, optionally as of just before the given batch."""
        return self._read_layers(list(self._live_layers(before, parts).values()))

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows written by one batch. Only the latest batch is guaranteed to be available."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._path(PartitionSegment(batch_no, BATCH_PREFIX)))
            .drop(PART_COLUMN)
        )

    def superseded(self) -> list[str]:
        """List the folders that snapshots have superseded and that are no longer read."""
        return sorted(map(self._path, self._superseded_layers()))

    def _path(self, segment: PartitionSegment) -> str:
        folder = join_path(self.folder, f"{segment.prefix}{segment.number}")
        return (
            join_path(folder, f"{PART_COLUMN}={segment.part}")
            if segment.part
            else folder
        )

    def _write(self, df: DataFrame, target: PartitionSegment) -> list[str]:
        """Write a batch or snapshot unless it is already committed, and return the partitions written."""
        if is_complete(self.spark, self._path(target)):
            return []
        batch_df = df.select(
            *self.schema.names, lit(target.number).cast("bigint").alias("batch_no")
        )
        if self.part_of:
            partitioned_df = batch_df.withColumn(PART_COLUMN, self.part_of()).hint(
                "rebalance", PART_COLUMN
            )
            compressed_writer(partitioned_df).mode("overwrite").partitionBy(
                PART_COLUMN
            ).parquet(self._path(target))
            parts = [
                path.rpartition("=")[2]
                for path in list_files(
                    self.spark, self._path(target), f"{PART_COLUMN}=*"
                )
            ]
        else:
            compressed_writer(batch_df).mode("overwrite").parquet(self._path(target))
            parts = [UNPARTITIONED]
        self._own_layers.update(target._replace(part=part) for part in parts)
        return parts

    def _read_layers(self, segment_groups: list[list[PartitionSegment]]) -> DataFrame:
        """Read and merge each partition's segments. The base segment is not shuffled unless many keys changed."""
        base_paths = [self._path(segments[0]) for segments in segment_groups]
        delta_paths = [
            self._path(segment)
            for segments in segment_groups
            for segment in segments[1:]
        ]
        if not base_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        if not self.keys or not delta_paths:
            return self._scan(base_paths + delta_paths, self.schema)
        base = self._scan(base_paths, self.schema)
        changes = self._scan(
            delta_paths, StructType([*self.schema, StructField("batch_no", LongType())])
        )
        latest = changes.groupBy(*self.keys).agg(
            max_by(struct(*self.schema.names), "batch_no").alias("row")
        )
        unchanged = base.join(
            changes,
            [base[key].eqNullSafe(changes[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged.unionByName(latest.select("row.*"))

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _layers(self) -> list[PartitionSegment]:
        """List the segments of all committed batches and snapshots, oldest first."""
        folders = {
            f"{prefix}{number}": PartitionSegment(number, prefix)
            for prefix in (BATCH_PREFIX, SNAPSHOT_PREFIX)
            for number in list_committed_ids(self.spark, self.folder, prefix)
        }
        if not self.part_of:
            return sorted(folders.values())
        names = (
            path.split("/")[-2:]
            for path in list_files(self.spark, self.folder, f"*/{PART_COLUMN}=*")
        )
        return sorted(
            folders[name]._replace(part=part.partition("=")[2])
            for name, part in names
            if name in folders
        )

    def _live_layers(
        self, before: int | None = None, parts: Collection[str] | None = None
    ) -> dict[str, list[PartitionSegment]]:
        """Map partitions to live segments. A snapshot supersedes older batches and, with keys, older snapshots."""
        selected_parts = None if parts is None else set(parts)
        live_segments = defaultdict(list)
        for segment in self._layers():
            if (before is None or segment.number < before) and (
                selected_parts is None or segment.part in selected_parts
            ):
                if segment.prefix == SNAPSHOT_PREFIX:
                    live_segments[segment.part] = [
                        prior
                        for prior in live_segments[segment.part]
                        if prior.prefix == SNAPSHOT_PREFIX and not self.keys
                    ]
                live_segments[segment.part].append(segment)
        return live_segments

    def _superseded_layers(self) -> set[PartitionSegment]:
        return set(self._layers()).difference(*self._live_layers().values())

    def _delete_own_superseded(self) -> None:
        superseded = self._own_layers & self._superseded_layers()
        self._own_layers.difference_update(superseded)
        live_folders = {
            segment._replace(part=UNPARTITIONED) for segment in self._own_layers
        }
        unused_folders = {
            segment._replace(part=UNPARTITIONED) for segment in superseded
        } - live_folders
        for segment in superseded | unused_folders:
            fs, path = resolve_hadoop_path(self.spark, self._path(segment))
            fs.delete(path, True)
