"""Feature tables for model serving: one row per known reader and one row per article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, min_by

from nextread.columns import (
    ARTICLE_INPUTS,
    CATEGORY_SHARE_COLUMNS,
    DISPLAY_COLUMNS,
    READER_INPUTS,
    require_columns,
)


def build_reader_features(train_df: DataFrame) -> DataFrame:
    """Return each reader's features from their first training row, and their count of distinct feature combinations."""
    require_columns(train_df, ("user_id", "read_no", *READER_INPUTS), "the train set")
    variants = train_df.groupBy("user_id", *READER_INPUTS).agg(
        F.min("read_no").alias("first_read")
    )
    first_values = (min_by(name, "first_read").alias(name) for name in READER_INPUTS)
    return variants.groupBy("user_id").agg(
        *first_values, count("*").alias("n_variants")
    )


def build_article_features(
    train_df: DataFrame, articles: DataFrame | None
) -> DataFrame:
    """Aggregate features per training article, averaging category shares, and add display columns from ``articles``."""
    require_columns(train_df, ("page_id", *ARTICLE_INPUTS), "the train set")
    # Frequencies are constant per article; max preserves them exactly, whereas avg could add rounding error.
    features = train_df.groupBy("page_id").agg(
        *(
            (avg if name in CATEGORY_SHARE_COLUMNS else F.max)(name).alias(name)
            for name in ARTICLE_INPUTS
        )
    )
    if articles is None:
        return features.selectExpr(
            "*",
            "string(NULL) AS title",
            "string(NULL) AS url",
            "timestamp(NULL) AS issued_at",
        )
    return features.join(
        articles.select("page_id", *DISPLAY_COLUMNS), "page_id", "left"
    )
