"""Text normalization and tokenization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    zip_with,
)
from pyspark.sql.types import StringType

from nextread.session import register_pickle_by_value

register_pickle_by_value(__name__)

# URLs and email addresses. The lookbehind keeps matching time linear in the word length.
URL_PATTERN = r"http\S+|www[^\n]\S+"
EMAIL_PATTERN = r"(?<!\S)\S+@\S+"
MIN_KEYWORD_LENGTH = 3


@arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """Convert to lowercase ASCII, decomposing accents and ligatures and dropping other non-ASCII characters.

    Spark has no built-in Unicode normalization, so this step uses Arrow's native kernels.
    """
    return pc.ascii_lower(
        pc.replace_substring_regex(
            pc.utf8_normalize(text, "NFKD"), r"[^\x00-\x7f]+", ""
        )
    )


def unicode_lower(text: Column) -> Column:
    """Lowercase text using the Unicode root locale, regardless of the executors' locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def light_clean(text: Column) -> Column:
    """Lowercase text and strip punctuation and digits, preserving accents and non-Latin scripts. Never returns null."""
    without_punctuation = regexp_replace(
        coalesce(text, lit("")), r"[^\p{L}\p{N}_]+", " "
    )
    return unicode_lower(regexp_replace(without_punctuation, r"\p{Nd}+", ""))


def extract_words(ascii_text: Column) -> Column:
    """Tokenize ``ascii_lower`` output into words. Digits are stripped first, so they do not split a word."""
    return _strip_digits_and_tokenize(ascii_text, "[a-z_]+")


def extract_keyword_candidates(ascii_text: Column) -> Column:
    """Tokenize like ``extract_words``, but keep hyphens and drop URLs, email addresses and very short words."""
    cleaned_text = regexp_replace(
        regexp_replace(ascii_text, URL_PATTERN, ""), EMAIL_PATTERN, ""
    )
    return _strip_digits_and_tokenize(cleaned_text, f"[a-z_-]{{{MIN_KEYWORD_LENGTH},}}")


def tokenize_with_breaks(text: Column) -> Column:
    """Tokenize into lowercase words in order, emitting an empty string for each separator other than spaces."""
    return regexp_extract_all(
        unicode_lower(text), lit(r"([\p{L}\p{M}]+)|[^\p{L}\p{M} ]+"), 1
    )


def build_bigrams(words: Column) -> Column:
    """Build space-separated bigrams from adjacent words."""
    next_words = F.slice(words, 2, size(words))
    return array_compact(
        zip_with(words, next_words, lambda left, right: concat(left, lit(" "), right))
    )


def _strip_digits_and_tokenize(text: Column, pattern: str) -> Column:
    return regexp_extract_all(regexp_replace(text, "[0-9]+", ""), lit(pattern), 0)
