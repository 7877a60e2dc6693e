"""Shared directory for passing tables between jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextread.session import configure, run_concurrently
from nextread.sources.filesystem import is_complete, join_path
from nextread.sources.scratch import compressed_writer, new_scratch_path


class MissingTableError(FileNotFoundError):
    """A table that an earlier job should have written is absent or half-written."""


class Workspace:
    """Parquet tables under one root, local or in an object store, addressed by relative name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root)
        self._written: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in scratch storage that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, replacing earlier or half-written output, and return it as stored."""
        compressed_writer(df).mode("overwrite").parquet(self.path(name))
        self._written[name] = df.schema
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, tables[name]) for name in tables},
        )

    def read(self, name: str) -> DataFrame:
        """Read a table that was fully written by this run or a previous one."""
        path = self.path(name)
        if name in self._written:
            return self.spark.read.schema(self._written[name]).parquet(path)
        if not is_complete(self.spark, path):
            raise MissingTableError(
                f"{path} is missing or half-written; run the job that writes it"
            )
        return self.spark.read.parquet(path)
