"""Toxicity scoring with a string-kernel support vector machine that is robust to obfuscated spellings.

Labels apply to sentences or longer texts, but only a few of their words are toxic. Training therefore uses
multiple-instance learning (Andrews et al., 2002): all words in a non-toxic text are non-toxic, and every toxic text
contains at least one toxic word. A text is scored by its most toxic words, so its length never dilutes the score.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode

from signalmill.llm.batches import fold, map_texts, split_words, utf8_bytes
from signalmill.llm.string_kernel import KernelSum, fit_svm
from signalmill.llm.training import Calibration, fit_calibration
from signalmill.operators.columns import with_struct_fields
from signalmill.operators.ranking import top_per_key
from signalmill.workspace import materialize_compacted, materialize

MAX_WORD_LENGTH = 48
LABEL_NOISE = 0.03
MAX_CANDIDATE_WORDS = 20_000
CANDIDATES_PER_TEXT = 32
ATTRIBUTION_ITERATIONS = 10
MIN_ATTRIBUTION = 0.3
MAX_WORD_COST = 20
NON_TOXIC_MARGIN = -1.0


def readings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Extract all word variants from the texts, along with their source row indices.

    Variants are the words themselves plus rejoined fragments such as ``i.d.i.o.t``, ``id-iot`` or ``i d i o t``.
    Words longer than ``MAX_WORD_LENGTH`` characters are split into chunks.
    """
    texts = fold(texts)
    words = split_words(texts)
    if (words.ends - words.starts).max(initial=0) >= MAX_WORD_LENGTH:
        texts = pc.replace_substring_regex(
            texts, rf"([0-9a-z\x{{80}}-\x{{10FFFF}}]{{{MAX_WORD_LENGTH}}})", r"\1 "
        )
        words = split_words(texts)
    rows = words.rows
    is_single_char = pc.utf8_length(words.values).to_numpy() == 1
    gaps = words.starts[1:] - words.ends[:-1]
    is_punct_gap = (gaps == 1) & (utf8_bytes(texts)[0][words.ends[:-1]] > ord(" "))
    joins_next = (rows[1:] == rows[:-1]) & (
        is_punct_gap | is_single_char[1:] & is_single_char[:-1] & (gaps <= 3)
    )

    bounds = np.flatnonzero(np.diff(joins_next, prepend=False, append=False))
    bounds[1::2] += 1
    fragments = pa.LargeListArray.from_arrays([*bounds, len(rows)], words.values).take(
        np.arange(0, len(bounds), 2)
    )
    joined = pc.binary_join(fragments, pa.scalar("", pa.large_string()))
    valid = pc.utf8_length(joined).to_numpy() <= MAX_WORD_LENGTH
    return pa.concat_arrays([words.values, joined.filter(valid)]), np.concatenate(
        [rows, rows[bounds[::2]][valid]]
    )


def _distinct_word_variants(texts: pa.Array) -> pa.Array:
    variants, rows = readings(texts)
    pairs = (
        pa.table({"row": rows, "word": variants})
        .group_by(["row", "word"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by("row")
    offsets = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pairs["word"].combine_chunks().cast(pa.string())
    )


def _find_most_toxic_words(
    margin_fn: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the top two margins among each text's distinct word variants, and the highest-scoring variant."""
    variants, rows = readings(texts)
    encoded = variants.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    margins = margin_fn(encoded.dictionary)[word_ids]
    candidates = np.flatnonzero(margins > NON_TOXIC_MARGIN)
    candidates = candidates[
        np.unique(
            rows[candidates] * len(variants) + word_ids[candidates], return_index=True
        )[1]
    ]
    candidates = candidates[
        np.lexsort((candidates, -margins[candidates], rows[candidates]))
    ]
    offsets = np.searchsorted(rows[candidates], np.arange(len(texts) + 1))
    top_margins = np.full((len(texts), 2), NON_TOXIC_MARGIN)
    for rank in range(2):
        has_candidate = np.diff(offsets) > rank
        top_margins[has_candidate, rank] = margins[
            candidates[offsets[:-1][has_candidate] + rank]
        ]
    top_idx = pa.array(
        np.append(candidates, 0)[offsets[:-1]], mask=np.diff(offsets) == 0
    )
    return top_margins, variants.take(top_idx).cast(pa.string())


def _learn_toxic_words(bags: DataFrame, counts: DataFrame, limit: int) -> pa.Table:
    """Return ``word`` and ``texts`` for up to ``limit`` words that best explain the toxic labels, best first.

    In each iteration, every toxic text distributes one unit of attribution across its candidate words in proportion
    to their previous attribution. Words that merely co-occur with a toxic word, as in duplicate texts, quickly
    decay to zero.
    """
    candidates = (
        counts.filter("evidence > 0")
        .orderBy(desc("evidence"), "word")
        .limit(MAX_CANDIDATE_WORDS)
    )
    occurrences = bags.filter("label = 1").select(
        "example", explode("words").alias("word")
    )
    occurrences = occurrences.join(broadcast(candidates), "word")
    occurrences = top_per_key(
        occurrences,
        ["example"],
        [desc("evidence"), "word"],
        CANDIDATES_PER_TEXT,
        "place",
    )
    table = occurrences.toArrow().sort_by(
        [("word", "ascending"), ("example", "ascending")]
    )
    _, first_idx, word_ids = np.unique(
        table["word"].to_numpy(), return_index=True, return_inverse=True
    )
    _, text_ids = np.unique(table["example"].to_numpy(), return_inverse=True)
    attribution = table["evidence"].to_numpy()[first_idx]
    for _ in range(ATTRIBUTION_ITERATIONS):
        attribution = np.bincount(
            word_ids,
            attribution[word_ids]
            / np.bincount(text_ids, attribution[word_ids])[text_ids],
        )
    order = np.argsort(-attribution, kind="stable")[:limit]
    toxic_words = table.take(first_idx[order[attribution[order] >= MIN_ATTRIBUTION]])
    return pa.table({"word": toxic_words["word"], "texts": toxic_words["toxic"]})


def _fit_word_classifier(
    bags: DataFrame, n_landmarks: int, max_words: int
) -> KernelSum:
    """Fit a classifier that separates toxic words from the most similar and most frequent non-toxic words."""
    [toxic_prior] = bags.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()
    counts = bags.select("label", explode("words").alias("word")).groupBy("word")
    counts = counts.agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    pos_weight, neg_weight = np.log(
        [(1 - LABEL_NOISE) / toxic_prior, LABEL_NOISE / (1 - toxic_prior)]
    ).tolist()
    counts = materialize_compacted(
        counts.withColumn(
            "evidence", col("toxic") * pos_weight + col("clean") * neg_weight
        )
    )

    positives = _learn_toxic_words(bags, counts, max_words)
    toxic_words = positives["word"].combine_chunks()
    similarity = KernelSum.of(toxic_words, np.ones(len(positives)), NON_TOXIC_MARGIN)
    negatives = counts.filter("evidence < 0").select(
        "word", col("clean").alias("texts")
    )
    negatives = negatives.withColumn(
        "likeness", map_texts("word", similarity.evaluator, "double")
    )
    similar, frequent = (
        negatives.orderBy(desc(key), "word").limit(max_words)
        for key in ("likeness", "texts")
    )
    negatives = (
        similar.union(frequent)
        .distinct()
        .toArrow()
        .sort_by([("likeness", "descending"), ("word", "ascending")])
    )
    if not len(positives) or not len(negatives):
        return similarity

    words = pa.concat_arrays([toxic_words, negatives["word"].combine_chunks()])
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = np.minimum(
        np.concatenate([positives["texts"], negatives["texts"]]), MAX_WORD_COST
    ).astype(float)
    # Hard negative mining: fit on toxic landmarks only, then add the highest-scoring non-toxic words as landmarks.
    landmarks = toxic_words[: n_landmarks // 2]
    initial_margins = fit_svm(words, labels, costs, landmarks).evaluator()(
        words[len(positives) :]
    )
    hard_negative_idx = (
        len(positives)
        + np.argsort(-initial_margins, kind="stable")[: n_landmarks - len(landmarks)]
    )
    return fit_svm(
        words,
        labels,
        costs,
        pa.concat_arrays([landmarks, words.take(hard_negative_idx)]),
    )


@dataclass(frozen=True)
class ToxicityModel:
    margins: KernelSum
    calibration: Calibration

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and ``worst_word``, its most toxic word.

        Rows are scored independently without a shuffle, so duplicates get the same score. Null or empty text scores
        the same as text with only non-toxic words and has a null ``worst_word``. Ties resolve to the first word.
        """

        def make_scorer():
            margin_fn = self.margins.evaluator(NON_TOXIC_MARGIN)

            def score_texts(texts: pa.Array) -> tuple:
                top_margins, top_words = _find_most_toxic_words(margin_fn, texts)
                return self.calibration(top_margins), top_words

            return score_texts

        return with_struct_fields(
            docs, map_texts(text_col, make_scorer, "score double, worst_word string")
        )


def fit_toxicity(
    examples: DataFrame, n_landmarks: int = 512, max_words: int = 4000
) -> ToxicityModel:
    """Fit a toxicity model on labelled sentences or documents from ``sample_examples``. Label 1 is toxic.

    Words are counted and filtered in Spark. The SVM is fitted on at most ``3 * max_words`` of them, of which
    ``n_landmarks`` form the basis of its Nystroem features. If there are no examples, every score is 0.
    """
    words = map_texts("text", lambda: _distinct_word_variants, "array<string>")
    bags = materialize(
        examples.select("example", "label", "calibrates", words.alias("words"))
    )
    train_model, full_model = (
        _fit_word_classifier(df, n_landmarks, max_words)
        for df in (bags.filter("NOT calibrates"), bags)
    )

    def make_scorer():
        margin_fn = train_model.evaluator(NON_TOXIC_MARGIN)
        return lambda texts: _find_most_toxic_words(margin_fn, texts)[0]

    holdout = with_struct_fields(
        examples.filter("calibrates"),
        map_texts("text", make_scorer, "worst double, second double"),
    )
    return ToxicityModel(
        full_model, fit_calibration(holdout, ["worst", "second"], default_label=0)
    )
