"""Frequency encoding: map each category to its relative frequency in the training data."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from nextread.columns import ENCODED_COLUMNS
from nextread.operators.joins import join_lookup

MAPPING_SCHEMA = "column_name string, category string, n_rows bigint, frequency double"


class FrequencyEncoder(Estimator):
    """Computes category frequencies for all given columns at once. Nulls are excluded from counts and totals."""

    def __init__(self, columns: Sequence[str] = ENCODED_COLUMNS):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> "FrequencyEncoderModel":
        unpivoted_df = dataset.unpivot(
            [], self.columns, "column_name", "category"
        ).dropna()
        counts_df = unpivoted_df.groupBy("column_name", "category").agg(
            count("*").alias("n_rows")
        )
        frequency = col("n_rows") / F.sum("n_rows").over(
            Window.partitionBy("column_name")
        )
        return FrequencyEncoderModel(
            counts_df.withColumn("frequency", frequency), self.columns
        )


class FrequencyEncoderModel(Model):
    """Adds ``<column>_freq`` for each column. The mapping is kept as a DataFrame, so it scales to any cardinality."""

    def __init__(self, mapping: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS):
        super().__init__()
        self.mapping = mapping
        self.columns = list(columns)

    @classmethod
    def read_json(
        cls, spark: SparkSession, path: str, columns: Sequence[str] = ENCODED_COLUMNS
    ) -> "FrequencyEncoderModel":
        return cls(spark.read.schema(MAPPING_SCHEMA).json(path), columns)

    def write_json(self, path: str) -> "FrequencyEncoderModel":
        """Write the mapping as JSON Lines, overwriting existing output, and return an encoder that reads from it."""
        self.mapping.write.mode("overwrite").json(path)
        return self.read_json(self.mapping.sparkSession, path, self.columns)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the frequency columns, leaving them null for null and unseen categories."""

        def build_join_key(column_name: Column, category_col: str) -> Column:
            return concat(column_name, lit("="), category_col)

        # Using one join key for all columns lets the joins reuse a single broadcast or shuffle of the mapping.
        lookup_df = self.mapping.select(
            build_join_key(col("column_name"), "category").alias("_entry"), "frequency"
        ).dropna()
        for name in self.columns:
            frequencies_df = lookup_df.withColumnRenamed("frequency", f"{name}_freq")
            df = join_lookup(
                df.withColumn("_entry", build_join_key(lit(name), name)),
                frequencies_df,
                "_entry",
            )
        return df.drop("_entry")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the frequency columns to new data, using 0 for null and unseen categories."""
        return self.encode(dataset).fillna(
            0.0, [f"{name}_freq" for name in self.columns]
        )
