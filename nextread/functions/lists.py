"""Parsers for lists serialized as strings: comma-separated histories and stringified lists of page IDs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, regexp_extract_all, trim, when


@dataclass(frozen=True)
class ElementType:
    """Regex pattern (excluding surrounding spaces) and data type for the elements of a comma-separated list."""

    pattern: str
    data_type: str

    def is_broken_in(self, serialized_list: Column) -> Column:
        """Check whether any list element is malformed. Possessive quantifiers avoid a regex stack overflow."""
        return ~serialized_list.rlike(
            rf"\A *+{self.pattern} *+(?:, *+{self.pattern} *+)*+\z"
        )

    def cast(self, element: Column) -> Column:
        """Trim an already validated element and cast it to the data type."""
        return trim(element).try_cast(self.data_type)

    def parse(self, element: Column) -> Column:
        """Validate and cast an element, returning null if it does not match the pattern."""
        return when(element.rlike(rf"\A *+{self.pattern} *+\z"), self.cast(element))


IDENTIFIER = ElementType(r"[^,]++", "string")
INTEGER = ElementType(r"[0-9]{1,13}+", "bigint")
DECIMAL_NUMBER = ElementType(r"[0-9]{1,13}+(?:\.[0-9]++)?+", "double")


def quoted_ids(printed: Column) -> Column:
    """Extract non-empty single-quoted IDs, pairing quotes from left to right."""
    return array_remove(regexp_extract_all(printed, lit(r"'([^']*)'"), 1), "")


def listed_ids(text: Column) -> Column:
    """Extract IDs from a stringified or comma-separated list, splitting on whitespace, commas, quotes and brackets."""
    return regexp_extract_all(text, lit(r"[^\s,'\[\]]+"), 0)
