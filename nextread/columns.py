"""Column name groups shared across jobs, and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

READ_KEYS = ("user_id", "read_no", "page_id")
ENGAGEMENT_METRICS = (
    "number_of_clicks",
    "time_on_page",
    "scroll_percentage",
    "page_visits_count",
)
CATEGORY_COLUMNS = ("local_state", "local_region", "theme_main", "theme_sub")
CATEGORY_SHARE_COLUMNS = tuple(f"rel_{name}" for name in CATEGORY_COLUMNS)
GAP_COLUMNS = ("gap_days", "gap_hours", "gap_minutes", "within_one_day")
TEXT_FIELDS = ("title", "caption", "body")
DISPLAY_COLUMNS = ("title", "url", "issued_at")

ENCODED_COLUMNS = ("user_type", "day_period", *CATEGORY_COLUMNS)
MODEL_INPUTS = (
    "is_weekend",
    *CATEGORY_SHARE_COLUMNS,
    *(f"{name}_freq" for name in ENCODED_COLUMNS),
)
READER_INPUTS = ("is_weekend", "user_type_freq", "day_period_freq")
ARTICLE_INPUTS = tuple(name for name in MODEL_INPUTS if name not in READER_INPUTS)


def as_doubles(column_names: Iterable[str]) -> list[Column]:
    """Cast the given columns to double. Booleans become 0 or 1."""
    return [expr(f"double(`{name}`) AS `{name}`") for name in column_names]


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str], table: str) -> None:
    """Fail fast if ``df`` is missing required columns, listing all of them in the error."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns: {', '.join(missing)}")
