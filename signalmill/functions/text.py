"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    contains,
    left,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    trim,
    when,
)

# Valid line break positions: end of text, either side of a run of spaces, or after a hyphen with two letters on
# each side. Lookbehind length is measured in UTF-16 code units, and two letters can take up to four.
LINE_BREAK = r"(?:\z|(?<= )(?! )|(?<! )(?= )|(?<=-)(?<=\p{L}{2,4}-)(?=\p{L}{2}))"


def strip_leading_zeros(code: Column | str) -> Column:
    """Strip leading zeros so differently padded codes match. An all-zero code becomes the empty string."""
    return ltrim(code, lit("0"))


def drop_suffix(text: Column | str, length: int) -> Column:
    return left(text, F.length(text) - length)


def classify_by_keyword(text: Column | str, labels: Mapping[str, str]) -> Column:
    """Return the label of the first keyword in ``labels`` found in ``text`` (case-sensitive), or null if none is."""
    return coalesce(
        *(
            when(contains(text, lit(keyword)), label)
            for keyword, label in labels.items()
        )
    )


def normalize_words(text: Column | str) -> Column:
    """Return the alphanumeric tokens in ``text``, lowercased and separated by single spaces."""
    return lower(trim(regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")))


def wrap_lines(text: Column | str, width: int) -> Column:
    """Word-wrap ``text`` into an array of lines of at most ``width`` code points.

    A line ends at the last break that fits, unless the next word is longer than ``width``, in which case that word
    is split to fill the line. Whitespace is converted to spaces, which are trimmed around line breaks.
    """
    overlong_word = rf"(?:.(?!{LINE_BREAK})){{{width}}}+"
    line_pattern = rf"(?s)(?>\A| *)((?>.{{1,{width}}}{LINE_BREAK})(?!{overlong_word})|.{{{width}}})"
    lines = regexp_extract_all(
        regexp_replace(text, r"[\t-\r]", " "), lit(line_pattern), 1
    )
    return array_remove(transform(lines, lambda line: rtrim(line)), "")
