"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with unique join keys, using null-safe equality.

    Spark broadcasts the lookup table if its runtime size allows. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle, which is not the case for a table
    just aggregated by the join key. Null-safe keys are hashed differently from grouping keys, so using them
    forces a separate shuffle on each side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
