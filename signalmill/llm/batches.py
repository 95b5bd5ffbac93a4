"""Arrow batch utilities for text: size-limited column slices and tokenization into flat arrays."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**21

# Word bytes are digits, lowercase letters and all non-ASCII bytes.
_IS_WORD_BYTE = np.array(
    [byte >= 128 or chr(byte).isdigit() or chr(byte).islower() for byte in range(256)]
)


def iter_text_slices(
    texts: pa.Array, max_bytes: int, bytes_per_row: int = 0
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + bytes_per_row
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid UTF-8 byte with ``?``, preserving byte offsets."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                text.decode(errors="surrogateescape").encode(errors="replace")
                for text in raw
            ],
            texts.type,
        )
    return texts


def map_texts(
    text: Column | str,
    fn_factory: Callable[[], Callable[[pa.Array], object]],
    return_type: str,
) -> Column:
    """Apply a function to slices of a text column, replacing nulls with empty strings and invalid bytes with ``?``.

    ``fn_factory`` runs once per task and returns the function to apply. That function must return one value of the
    DDL type ``return_type`` per text or, for a struct type, a matrix or a tuple of columns.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow(values) -> pa.Array:
        values = tuple(values.T) if getattr(values, "ndim", 1) == 2 else values
        if not isinstance(values, tuple):
            return pa.array(values, arrow_type)
        columns = [
            pa.array(column, field.type)
            for column, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = None
        for texts in map(_sanitize_utf8, batches):
            fn = fn or fn_factory()
            yield pa.concat_arrays(
                [
                    to_arrow([]),
                    *(
                        to_arrow(fn(chunk))
                        for chunk in iter_text_slices(texts, SLICE_BYTES)
                    ),
                ]
            )

    return arrow_udf(map_batches, spark_type)(coalesce(text, lit("")))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Word tokens for a batch of texts. The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and tokenize into runs of ASCII letters, digits and non-ASCII characters."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    is_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word[1:] & is_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word & ~continues_word[:-1])
    ends = np.flatnonzero(is_word & ~continues_word[1:]) + 1
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    values = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(data[is_word])
    )
    return TokenizedTexts(values, np.searchsorted(starts, offsets), starts, ends)


def fold(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace non-ASCII whitespace, punctuation and symbols with spaces."""
    data, _ = utf8_bytes(texts)
    # Matching only the separators in this batch is much cheaper than compiling a pattern for all of them.
    non_ascii_chars = set(data[data > 127].tobytes().decode(errors="ignore"))
    separators = [
        char for char in non_ascii_chars if unicodedata.category(char)[0] not in "LMN"
    ]
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, f"[{''.join(separators)}]", " ")
        if separators
        else texts
    )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the indices 0 to ``count - 1`` for each count, concatenated."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
