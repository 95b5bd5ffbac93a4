"""Detect and remove benchmark contamination in training documents.

Documents are matched against a suffix automaton of the benchmark items in a single pass, without a shuffle. A
benchmark too large for one automaton is split into shards, one pass each; only their matches are materialized and
joined back.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null or empty text has no
words, in both documents and benchmark items.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from signalmill.llm.batches import (
    map_texts,
    positions_within_groups,
    split_words,
    utf8_bytes,
)
from signalmill.llm.suffix_automaton import SuffixAutomaton, build_automaton
from signalmill.operators.columns import (
    let,
    temp_column_name,
    with_column_evaluated_once,
    with_struct_fields,
)
from signalmill.operators.joins import with_lookup
from signalmill.operators.partitioning import repartition_if_small
from signalmill.session import apply_defaults
from signalmill.workspace import materialize

SPANS_TYPE = (
    "array<struct<first_word bigint, last_word bigint, start_byte int, end_byte int>>"
)
OVERLAP_SCHEMA = (
    f"n_words bigint, longest_match bigint, spans {SPANS_TYPE}, item_ids array<string>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds and shard size for overlap detection.

    A word sequence shared with an item is a match if it has at least ``window_words`` words or covers
    ``item_coverage`` of the item. By default, an item shorter than the window must therefore appear in full.

    ``shard_bytes`` is the amount of benchmark text per automaton. An automaton needs about 10x that much memory in
    a task, and 100x while it is being built.
    """

    window_words: int = 10
    item_coverage: float = 1.0
    shard_bytes: int = 2**21

    def window(self, item_words: int) -> int:
        return max(
            1, min(self.window_words, math.ceil(self.item_coverage * item_words - 1e-9))
        )


@dataclass(frozen=True)
class _BenchmarkShard:
    vocabulary: pa.Array
    item_ids: list[str | None]
    automaton: SuffixAutomaton
    shortest_window: int

    def overlaps(self, texts: pa.Array) -> tuple:
        words, (_, offsets) = split_words(texts), utf8_bytes(texts)
        token_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        # Matches cannot cross an out-of-vocabulary word or a text boundary. Skip runs shorter than the smallest window.
        token_ids = np.insert(token_ids, words.bounds[1:], -1)
        ends = np.flatnonzero(token_ids < 0)
        lengths = np.diff(ends, prepend=-1)
        ends = ends[lengths > self.shortest_window]
        lengths = lengths[lengths > self.shortest_window]
        positions = np.repeat(ends - lengths + 1, lengths) + positions_within_groups(
            lengths
        )
        rows = np.searchsorted(words.bounds[1:] + np.arange(len(texts)), positions)

        longest = [0] * len(texts)
        items = defaultdict(set)
        depth_deltas = np.zeros(len(positions) + 1, np.int64)
        rows_view = memoryview(rows)
        deltas_view = memoryview(depth_deltas)
        for first, last, item_idx, match_length in self.automaton.occurrences(
            token_ids[positions].tolist()
        ):
            deltas_view[first] += 1
            deltas_view[last + 1] -= 1
            longest[rows_view[last]] = max(longest[rows_view[last]], match_length)
            items[rows_view[last]].add(self.item_ids[item_idx])

        spans = [[] for _ in range(len(texts))]
        for first, end in np.flatnonzero(
            np.diff(np.cumsum(depth_deltas) > 0, prepend=False)
        ).reshape(-1, 2):
            row = rows[first]
            word_range = positions[[first, end - 1]] - row
            byte_range = (
                np.array([words.starts[word_range[0]], words.ends[word_range[1]]])
                - offsets[row]
            )
            spans[row].append(
                (*(word_range - words.bounds[row]).tolist(), *byte_range.tolist())
            )
        return (
            np.diff(words.bounds),
            longest,
            spans,
            [sorted(items[row] - {None}) for row in range(len(texts))],
        )

    def overlap(self, text: Column) -> Column:
        return map_texts(text, lambda: self.overlaps, OVERLAP_SCHEMA)


def _build_benchmark_shards(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[_BenchmarkShard]:
    """Lazily index the benchmark's ``item_id`` and ``text`` into bounded-size shards. Always yields at least one."""
    items = benchmark.selectExpr(
        "CAST(item_id AS string) AS id", "coalesce(text, '') AS text"
    )
    n_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / config.shard_bytes
        ),
    )
    for shard_idx in range(n_shards):
        table = (
            items.filter(pmod(xxhash64("id", "text"), lit(n_shards)) == shard_idx)
            .distinct()
            .toArrow()
        )
        words = split_words(table["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        token_ids = encoded.indices.to_numpy().tolist()
        sequences = [
            token_ids[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        windows = [config.window(len(item)) for item in sequences]
        shortest = min(
            (size for size, item in zip(windows, sequences) if item), default=1
        )
        yield _BenchmarkShard(
            encoded.dictionary,
            table["id"].to_pylist(),
            build_automaton(sequences, windows),
            shortest,
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField(
            "last_word", greatest(last["last_word"], span["last_word"])
        )
        extended = extended.withField(
            "end_byte", greatest(last["end_byte"], span["end_byte"])
        )
        merged = array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return when(span["first_word"] <= last["last_word"] + 1, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(SPANS_TYPE), merge_span)


def _with_overlap(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    config: OverlapConfig,
    text_col: str,
) -> DataFrame:
    """Add the struct column ``output_col`` with schema ``OVERLAP_SCHEMA``."""
    apply_defaults(docs.sparkSession)
    text = col(text_col)
    shards = _build_benchmark_shards(benchmark, config)
    match_dfs = []
    shard = next(shards)
    for next_shard in shards:
        shard_matches = with_struct_fields(
            docs.select(text_col), shard.overlap(text)
        ).filter("size(spans) > 0")
        match_dfs.append(
            materialize(
                shard_matches.withColumn("key", md5(text)).drop(text_col).distinct()
            )
        )
        shard = next_shard
    docs = with_column_evaluated_once(docs, output_col, shard.overlap(text))
    if not match_dfs:
        return docs

    aggs = (
        flatten(collect_list(field)).alias(field) for field in ("spans", "item_ids")
    )
    matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(F.max("longest_match").alias("longest"), *aggs)
    )
    lookup_col = temp_column_name()
    current = col(output_col)
    previous = col(lookup_col)
    merged = struct(
        current["n_words"].alias("n_words"),
        greatest(current["longest_match"], previous["longest"]).alias("longest_match"),
        _merge_spans(concat(current["spans"], previous["spans"])).alias("spans"),
        sort_array(array_union(current["item_ids"], previous["item_ids"])).alias(
            "item_ids"
        ),
    )
    docs = with_lookup(docs, lookup_col, md5(text), materialize(matches))
    return docs.withColumn(
        output_col, when(previous.isNull(), current).otherwise(merged)
    ).drop(lookup_col)


def _count_matched_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda n, span: n + span["last_word"] - span["first_word"] + 1,
    )


def mark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Annotate each row with the overlap between its full text and ``benchmark`` (``item_id``, ``text``).

    - ``n_words``, ``n_hit``: total word count and number of matched words.
    - ``spans``: ranges of matched words, as zero-based word indices and UTF-8 byte offsets.
    - ``item_ids``: distinct ids of matching items, as sorted strings. Items with a null id match but are not listed.
    - ``longest_match``: length in words of the longest contiguous match with a single item, or 0.

    Duplicate rows get identical results, and an empty benchmark matches nothing.
    """
    overlap_col = temp_column_name()
    overlap = col(overlap_col).withField(
        "n_hit", _count_matched_words(col(overlap_col)["spans"])
    )
    return with_struct_fields(
        _with_overlap(docs, overlap_col, benchmark, config, text_col), overlap
    ).drop(overlap_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, keeping the surrounding separators so that words are not concatenated."""

    def join_unmatched(data: Column) -> Column:
        starts = array_prepend(spans["end_byte"], 0)
        ends = array_append(spans["start_byte"], length(data))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    return let(text.cast("binary"), join_unmatched)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_coverage: float = 0.5,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Remove matched spans so that no benchmark match remains. Clean rows and all other columns are unchanged.

    A row is dropped instead if its fraction of matched words exceeds ``max_coverage``, or if removing the spans
    creates a new match. For edited rows, the existing column ``length_col`` is set to the new character count.
    """
    overlap_col = temp_column_name()
    spans = col(overlap_col)["spans"]
    annotated = _with_overlap(
        repartition_if_small(docs), overlap_col, benchmark, config, text_col
    )
    # Materialize the contaminated rows to avoid searching the clean ones a second time.
    contaminated = materialize(annotated.filter(F.size(spans) > 0))
    edited = contaminated.filter(
        _count_matched_words(spans) <= max_coverage * col(overlap_col)["n_words"]
    )
    edited = edited.withColumn(text_col, _remove_spans(col(text_col), spans)).drop(
        overlap_col
    )
    if length_col:
        edited = edited.withColumn(length_col, length(text_col))
    edited = (
        _with_overlap(edited, overlap_col, benchmark, config, text_col)
        .filter(F.size(spans) == 0)
        .drop(overlap_col)
    )

    contaminated_hashes = materialize(
        contaminated.select(md5(text_col).alias("key")).distinct()
    )
    clean = with_lookup(docs, overlap_col, md5(text_col), contaminated_hashes).filter(
        isnull(overlap_col)
    )
    return clean.drop(overlap_col).union(edited)
