"""Lexicon-based sentiment scoring with negation and emphasis rules, based on VADER (Hutto and Gilbert, 2014).

Texts are exploded into tokens, joined to the lexicon and aggregated, all in generated JVM code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, regexp_extract_all

from signalmill.operators.joins import broadcast_if_small

# A run of characters without ASCII whitespace, excluding leading and trailing ASCII punctuation.
TOKEN = r"(?!\p{Punct})\S+(?<!\p{Punct})"

# Scoring rule weights.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
MODIFIER_DISTANCE_WEIGHTS = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOST = 0.18
MANY_QUESTIONS_BOOST = 0.96
NEUTRAL_THRESHOLD = 1e-9
NORMALIZATION_ALPHA = 15


def _apply_valence_rules(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adjust ``_value`` for capitalization, preceding modifiers and contrast, in that order."""
    has_caps_emphasis = (
        "_mixed_case AND _written != _token AND _written = upper(_written)"
    )
    tokens = tokens.withColumn(
        "_value",
        expr(f"_value + if({has_caps_emphasis}, sign(_value) * {CAPITALS_BOOST}D, 0)"),
    )
    modifiers = lexicon.filter("kind != 'word'").selectExpr(
        "token AS _earlier", "kind AS _kind"
    )
    for distance, weight in MODIFIER_DISTANCE_WEIGHTS.items():
        boost = f"sign(_value) * {MODIFIER_BOOST * weight}D"
        adjusted_valence = f"""CASE _kind WHEN 'booster' THEN _value + {boost} WHEN 'dampener' THEN _value - {boost}
            WHEN 'negator' THEN _value * {NEGATION_FACTOR}D ELSE _value END"""
        tokens = (
            tokens.withColumnRenamed(f"_earlier_{distance}", "_earlier")
            .join(modifiers, "_earlier", "left")
            .withColumn("_value", expr(adjusted_valence))
            .drop("_earlier", "_kind")
        )
    contrast_weight = f"""CASE WHEN _contrast_at IN (-1, _at) THEN 1 WHEN _at < _contrast_at THEN {BEFORE_CONTRAST_WEIGHT}D
        ELSE {AFTER_CONTRAST_WEIGHT}D END"""
    return tokens.withColumn("_value", expr(f"_value * {contrast_weight}"))


def _emphasis(text_col: str) -> Column:
    """Return the boost that exclamation and question marks add to the magnitude of a text's total valence."""
    n_exclamations, n_questions = (
        f"(octet_length({text_col}) - octet_length(replace({text_col}, '{mark}')))"
        for mark in "!?"
    )
    return expr(
        f"""least({n_exclamations}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}D + CASE
        WHEN {n_questions} < 2 THEN 0 WHEN {n_questions} < 4 THEN {n_questions} * {QUESTION_BOOST}D
        ELSE {MANY_QUESTIONS_BOOST}D END"""
    )


def score_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Replace ``text_col`` with a ``sentiment_score`` from -1 to 1, dropping duplicates and rows with null text.

    The other columns must uniquely identify each text. ``lexicon`` has one row per lowercase ``token``, whose
    ``kind`` is ``word``, with a ``valence``, or one of the modifiers ``booster``, ``dampener`` and ``negator``.
    """
    keys = df.drop(text_col).columns
    lexicon = broadcast_if_small(lexicon)
    texts = (
        df.dropna(subset=[text_col])
        .distinct()
        .withColumn("_written", regexp_extract_all(text_col, lit(TOKEN), 0))
        .withColumn("_tokens", expr("split(lower(array_join(_written, ' ')), ' ')"))
        .withColumn("_contrast_at", array_position("_tokens", CONTRAST_WORD) - 1)
        .withColumns(
            {
                "_mixed_case": col(text_col).rlike(r"\p{Ll}"),
                "_emphasis": _emphasis(text_col),
            }
        )
    )
    valences = lexicon.filter("kind = 'word' AND valence != 0").selectExpr(
        "token AS _token", "valence AS _value"
    )
    preceding_tokens = {
        f"_earlier_{distance}": expr(f"get(_tokens, _at - {distance})")
        for distance in MODIFIER_DISTANCE_WEIGHTS
    }
    # Always keep the first token so that a text without lexicon matches still gets a score.
    tokens = (
        texts.selectExpr("*", "posexplode_outer(_tokens) AS (_at, _token)")
        .withColumns({"_written": expr("get(_written, _at)"), **preceding_tokens})
        .join(valences, "_token", "left")
        .filter("_value IS NOT NULL OR _at = 0")
    )
    totals = (
        _apply_valence_rules(tokens, lexicon)
        .groupBy(*keys, "_emphasis")
        .agg(F.sum("_value").alias("_total"))
    )
    boosted_total = (
        f"if(abs(_total) >= {NEUTRAL_THRESHOLD}, _total + sign(_total) * _emphasis, 0)"
    )
    score = expr(f"round(_total / sqrt(_total * _total + {NORMALIZATION_ALPHA}), 4)")
    return totals.withColumn("_total", expr(boosted_total)).select(
        *keys, score.alias("sentiment_score")
    )
