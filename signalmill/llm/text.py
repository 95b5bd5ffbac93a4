"""Column expressions for tokenization, using rules that are portable across languages and SQL engines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Extract words of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z. Null yields an empty array."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def count_whitespace_tokens(text: Column | str) -> Column:
    """Count tokens delimited by ASCII whitespace. Null yields 0."""
    return regexp_count(coalesce(text, lit("")), lit(WHITESPACE_TOKEN_PATTERN)).cast(
        "bigint"
    )
