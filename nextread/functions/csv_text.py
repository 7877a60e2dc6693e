"""Expressions for parsing CSV content stored in a string column.

Spark's built-in reader assumes the same column order for all files and cannot detect a file truncated
inside a quoted field. These expressions allow each file to be validated and mapped using its own header.
A quote opens a quoted field only at the start of a field; elsewhere it is a literal. All regex quantifiers
are possessive, so matching runs in linear time and cannot overflow the stack on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD = rf'(?:"[^"]*+")*+(?!"){_UNQUOTED_TEXT}'
_FIELD = rf'(?:"[^"]*+"?+)*+{_UNQUOTED_TEXT}'


def split_csv_records(text: Column) -> Column:
    """Split file content into raw records, header first, skipping blank lines. An unclosed quote extends to EOF."""
    record_pattern = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(
        regexp_extract_all(concat(text_without_bom, lit("\n")), lit(record_pattern), 1),
        "",
    )


def ends_inside_quote(record: Column) -> Column:
    """Check whether a raw record has an unterminated quoted field."""
    return ~record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def csv_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
