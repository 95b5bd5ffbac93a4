"""Exact single-pass token statistics for a corpus, based on a histogram of token counts and its suffix sums."""

import base64
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
)

from signalmill.llm.batches import map_texts
from signalmill.operators.columns import with_struct_fields
from signalmill.workspace import materialize

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
# tiktoken's regex engine overflows on a very long run of whitespace, unless it is at the end of the text.
_END_OF_LONG_SPACE = r"(?=\p{White_Space}\P{White_Space})(?<=\p{White_Space}{1000})"
LONG_TEXT_THRESHOLD = 100_000
LENGTHS_PER_BLOCK = 1024


def _load_token_counter(extension: str, vocabulary: bytes) -> Callable[[str], int]:
    if extension == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda text: len(processor.encode(text))
    if extension == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_bpe_tokens(text: str) -> int:
        chunks = (
            regex.split(_END_OF_LONG_SPACE, text)
            if len(text) > LONG_TEXT_THRESHOLD
            else [text]
        )
        return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

    return count_bpe_tokens


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without special tokens. Null and empty texts count as 0.

    ``tokenizer_path`` is a local ``.tiktoken`` rank file, a Hugging Face tokenizers ``.json`` or a SentencePiece
    ``.model``. Its contents are serialized with the tasks, so the file does not need to exist on executors.
    """
    path = Path(tokenizer_path)
    if path.suffix not in (".tiktoken", ".json", ".model"):
        raise ValueError(f"{path.name} is not a .tiktoken, .json or .model file")
    extension = path.suffix
    vocabulary = path.read_bytes()

    def make_batch_counter() -> Callable[[pa.Array], tuple]:
        token_counter = _load_token_counter(extension, vocabulary)
        return lambda texts: ([token_counter(text) for text in texts.to_pylist()],)

    return with_struct_fields(
        docs, map_texts(text_col, make_batch_counter, "n_tokens bigint")
    )


def length_histogram(docs: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Return one row per distinct length, with cumulative sums over that length and all greater lengths.

    All rows of ``docs`` are counted, including duplicates. Null lengths count as 0, and empty input yields an empty
    histogram.

    - ``n_tokens``, ``n_docs``: the length and its document count.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length.
    - ``quantile``: the fraction of documents of at most this length.
    - ``truncated_total``: the tokens remaining if every document is truncated to this length. Lowering the limit by
      one drops another ``docs_at_least`` tokens, down to ``next_shorter``, which is -1 for the shortest length.
    - ``total_docs``, ``total_tokens``: corpus-wide totals.
    """
    counts = docs.groupBy(coalesce(length_col, lit(0)).cast("bigint").alias("n_tokens"))
    counts = counts.agg(count("*").alias("n_docs")).withColumn(
        "tokens", col("n_tokens") * col("n_docs")
    )
    counts = materialize(
        counts.withColumn("block", expr(f"n_tokens div {LENGTHS_PER_BLOCK}"))
    )

    # Compute suffix sums within blocks of lengths, so the single-partition window only sees one row per block.
    blocks = counts.groupBy("block").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    global_window = Window.partitionBy(isnull("block"))
    desc_window = global_window.orderBy(desc("block"))
    blocks = blocks.select(
        "block",
        lead("longest", default=-1).over(desc_window).alias("longest_below"),
        *(
            (F.sum(name).over(desc_window) - col(name)).alias(f"{name}_above")
            for name in ("docs", "tokens")
        ),
        *(
            F.sum(name).over(global_window).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ),
    )
    block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        coalesce(lead("n_tokens").over(block_window), "longest_below").alias(
            "next_shorter"
        ),
        (col("docs_above") + F.sum("n_docs").over(block_window)).alias("docs_at_least"),
        (col("tokens_above") + F.sum("tokens").over(block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    quantile = expr("(total_docs - docs_at_least + n_docs) / total_docs")
    return suffix_sums.withColumns(
        {"quantile": quantile, "truncated_total": _tokens_within(col("n_tokens"))}
    )


def _tokens_within(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``tokens_kept``, ``tokens_lost`` and ``docs_cut`` for truncation at each ``context_limit``."""
    is_longest = col("docs_at_least") == col("n_docs")
    matching_limits = F.filter(
        lit(list(limits)).cast("array<bigint>"),
        lambda limit: (limit > col("next_shorter"))
        & ((limit <= col("n_tokens")) | is_longest),
    )
    tokens_kept = _tokens_within(least("context_limit", "n_tokens"))
    return histogram.withColumn("context_limit", explode(matching_limits)).select(
        "context_limit",
        tokens_kept.alias("tokens_kept"),
        (col("total_tokens") - tokens_kept).alias("tokens_lost"),
        expr("docs_at_least - if(context_limit >= n_tokens, n_docs, 0)").alias(
            "docs_cut"
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share`` in [0, 1], return the smallest ``n_tokens`` covering at least that fraction of documents."""
    prev_quantile = expr("(total_docs - docs_at_least) / total_docs")
    matching_probabilities = F.filter(
        lit(list(probabilities)).cast("array<double>"),
        lambda p: (p <= col("quantile")) & ((p > prev_quantile) | (prev_quantile == 0)),
    )
    return histogram.select(explode(matching_probabilities).alias("share"), "n_tokens")
