"""Tests for token counts against the tokenizer libraries and histogram statistics against NumPy."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalmill.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from signalmill.sources.tables import create_local_table
from tests.llm.prose import documents, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

TEXTS = [
    None,
    "",
    " ",
    "It's  été\n\n 12 <|endoftext|> 🙂 ",
    "same",
    "same",
    " ".join(random_words(random.Random(1), 50_000)),
]


@pytest.fixture(scope="module")
def folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no folder of tokenizers"
    )


def get_token_counts(spark, texts, tokenizer_path):
    docs = with_conflicting_columns(documents(spark, texts))
    return [
        n
        for _, n in collect_sorted_rows(
            count_tokens(docs, tokenizer_path), "doc_id", "n_tokens"
        )
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_counts_match_for_tiktoken_and_json_formats(spark, folder, name):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS, "a" + " \n" * 600_000 + "b  c"]
    assert get_token_counts(spark, texts, f"{folder}/{name}") == [
        len(tokenizer.encode(text or "")) for text in texts
    ]


def test_sentencepiece_counts(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{folder}/piece_bpe_32k.model"
    )
    assert get_token_counts(spark, TEXTS, f"{folder}/piece_bpe_32k.model") == [
        len(tokenizer.encode(text or "")) for text in TEXTS
    ]


def test_histogram_truncated_totals_and_quantiles_match_numpy(spark, many_partitions):
    rng = random.Random(2)
    lengths = np.array(
        [
            0,
            1023,
            1024,
            10**7,
            *[7] * 200,
            *(int(rng.lognormvariate(6, 2)) for _ in range(307)),
            0,
        ]
    )
    docs = create_local_table(
        spark, [*((int(n),) for n in lengths[:-1]), (None,)], "n_tokens bigint"
    )
    histogram = length_histogram(with_conflicting_columns(docs))
    assert collect_sorted_rows(
        histogram,
        "n_tokens",
        "n_docs",
        "tokens_at_least",
        "truncated_total",
        "quantile",
    ) == [
        (
            n,
            sum(lengths == n),
            lengths[lengths >= n].sum(),
            np.minimum(lengths, n).sum(),
            np.mean(lengths <= n),
        )
        for n in np.unique(lengths)
    ]
    assert set(collect_sorted_rows(histogram, "total_docs", "total_tokens")) == {
        (len(lengths), lengths.sum())
    }
    limits = [*range(3000), 10**7, 10**9]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == [
        (
            n,
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
            sum(lengths > n),
        )
        for n in limits
    ]
    probabilities = [0.0, 0.25, 0.5, 0.9, 0.999, 1.0]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(length_quantiles(histogram, probabilities)) == list(
        zip(probabilities, quantiles)
    )


def test_empty_input_returns_empty_histogram(spark, folder):
    assert (
        length_histogram(
            count_tokens(documents(spark, []), f"{folder}/byte_bpe_50k.tiktoken")
        ).count()
        == 0
    )
