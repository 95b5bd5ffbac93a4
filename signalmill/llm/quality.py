"""Score text quality by comparing compressed sizes under dictionaries trained on high- and low-quality text."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from signalmill.llm.batches import map_texts, utf8_bytes
from signalmill.llm.training import Calibration, fit_calibration, sample_rows
from signalmill.operators.columns import with_struct_fields

# A dictionary only helps near the start of the input, so compress in blocks to weight all parts of a text equally.
BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def measurer(self):
        """Return a function that computes two features per text, both between -1 and 1.

        The first is the difference between the two compressed sizes divided by their sum. The second is the larger
        compressed size as a fraction of the text size. It is needed because highly repetitive text compresses to
        almost nothing with both dictionaries, so the difference alone cannot classify it.
        """
        compressors = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=COMPRESSION_LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(
                    COMPRESSION_LEVEL, dictionary, write_dict_id=False
                )
            )

        def compute_features(text: memoryview) -> tuple[float, float]:
            n_blocks = max(1, math.ceil(len(text) / BLOCK_BYTES))
            blocks = [
                text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
                for i in range(n_blocks)
            ]
            good_size, bad_size = (
                sum(len(compressor.compress(block)) for block in blocks)
                for compressor in compressors
            )
            return (bad_size - good_size) / (bad_size + good_size), max(
                good_size, bad_size
            ) / max(good_size, bad_size, len(text))

        def compute_batch_features(texts: pa.Array) -> np.ndarray:
            data, offsets = utf8_bytes(texts)
            return np.array(
                [
                    compute_features(data[start:end].data)
                    for start, end in zip(offsets, offsets[1:])
                ]
            )

        return compute_batch_features


def _train_dictionary(
    examples: DataFrame, dictionary_bytes: int, max_blocks: int
) -> bytes:
    """Train a zstandard dictionary on line chunks sampled across the texts, or use the raw samples if too small.

    Chunks are deduplicated so that repeated boilerplate is not learned as a signal for either class.
    """
    chunks = regexp_extract_all("text", lit(f".{{1,{BLOCK_BYTES}}}"), 0)
    blocks = examples.select(explode(chunks).alias("block")).distinct()
    samples = [
        row.block.encode()
        for row in sample_rows(blocks, "block", max_blocks, blocks.count()).collect()
    ]
    if sum(map(len, samples)) <= max(dictionary_bytes, 32 * BLOCK_BYTES):
        return b"\n".join(samples)
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text is high quality, and its normalised ``size_difference``.

        Rows are scored independently without a shuffle, so duplicate rows get identical scores. Null text is treated
        as empty and scored with a difference of 0, like any text for which neither dictionary improves compression.
        """

        def make_scorer():
            compute_batch_features = self.dictionaries.measurer()

            def score_texts(texts: pa.Array) -> tuple:
                features = compute_batch_features(texts)
                return self.calibration(features), features[:, 0]

            return score_texts

        return with_struct_fields(
            docs,
            map_texts(text_col, make_scorer, "score double, size_difference double"),
        )


def fit_quality(
    examples: DataFrame, dictionary_bytes: int = 2**14, max_blocks: int = 8000
) -> QualityModel:
    """Fit a quality model on labelled texts from ``sample_examples``. Label 1 means high quality.

    Each dictionary is trained on at most ``max_blocks`` line chunks. With no examples, every score is 1.
    """
    train_examples = examples.filter("NOT calibrates")
    good_dictionary, bad_dictionary = (
        _train_dictionary(
            train_examples.filter(col("label") == label), dictionary_bytes, max_blocks
        )
        for label in (1, 0)
    )
    dictionaries = CompressionDictionaries(good_dictionary, bad_dictionary)
    features = map_texts(
        "text", dictionaries.measurer, "difference double, remainder double"
    )
    calibration_examples = with_struct_fields(examples.filter("calibrates"), features)
    return QualityModel(
        dictionaries,
        fit_calibration(
            calibration_examples, ["difference", "remainder"], default_label=1
        ),
    )
