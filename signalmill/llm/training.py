"""Shared classifier training utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from signalmill.operators.partitioning import default_parallelism
from signalmill.session import apply_defaults
from signalmill.workspace import materialize_compacted, materialize

CALIBRATION_FOLDS = 3
CALIBRATION_PENALTY = 0.1
NEWTON_STEPS = 50


def sample_rows(df: DataFrame, key: Column | str, limit: int, total: int) -> DataFrame:
    """Sample ``limit`` of ``total`` rows by lowest key hash, prefiltering so only about twice that many are sorted."""
    key_hash = pmod(xxhash64(key, lit("sample")), lit(2**52))
    return (
        df.filter(key_hash < 2**52 * (2 * limit + 50) / max(total, 1))
        .orderBy(key_hash)
        .limit(limit)
    )


def sample_examples(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_label: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize a stratified training sample of at most ``max_per_label`` full texts per label (0 and 1).

    ``labels`` may be the same table as ``texts``. Sampling is done on IDs so that only the sampled texts are
    shuffled. IDs that are null, have no text row or have no label are skipped. Duplicate IDs are deduplicated by
    taking the maximum label and text. Null text is treated as empty.

    Returns ``example`` (a numeric ID), ``text``, ``label``, ``weight`` (the number of labelled rows it represents)
    and ``calibrates``, which flags the third held out for calibration. Identical texts fall in the same split.
    """
    apply_defaults(texts.sparkSession)
    texts = texts.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    labels = materialize_compacted(
        labels.join(texts.select("id").distinct(), "id", "left_semi")
    )
    label_counts = labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    negatives, positives = (
        sample_rows(
            labels.filter(col("label") == label), "id", max_per_label, total
        ).withColumn("weight", lit(max(1.0, total / max_per_label)))
        for label, total in enumerate(label_counts)
    )
    sampled = texts.join(broadcast(negatives.union(positives)), "id")
    examples = sampled.groupBy("id", "label", "weight").agg(F.max("text").alias("text"))
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    examples = examples.withColumns(
        {"example": xxhash64("id"), "calibrates": is_holdout}
    ).drop("id")
    return materialize(examples.repartition(default_parallelism(texts)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from a classifier's raw scores to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return _sigmoid((raw_scores * self.slopes).sum(axis=1) + self.intercept)


def fit_calibration(
    holdout: DataFrame, score_cols: list[str], default_label: int
) -> Calibration:
    """Fit Platt scaling (1999) on held-out examples, using their ``label`` and ``weight`` columns.

    If only one label is present, every score equals that label. For empty input, every score is ``default_label``.
    """
    table = (
        holdout.select("example", "label", "weight", *score_cols)
        .toArrow()
        .sort_by("example")
    )
    labels = table["label"].to_numpy()
    weights = table["weight"].to_numpy()
    if len(set(labels)) < 2:
        return Calibration(
            np.zeros(len(score_cols)),
            np.inf if max(labels, default=default_label) else -np.inf,
        )

    raw_scores = np.column_stack([table[name].to_numpy() for name in score_cols])
    mean = raw_scores.mean(axis=0)
    scale = max(*raw_scores.std(axis=0), 1e-6)
    design = np.column_stack([(raw_scores - mean) / scale, np.ones(len(labels))])
    weights = weights / weights.mean()
    penalty = CALIBRATION_PENALTY * np.eye(design.shape[1])
    coef = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(design @ coef)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - penalty @ coef
        )
        coef += step / max(1.0, np.abs(step).max())
    slopes = coef[:-1] / scale
    return Calibration(slopes, float(coef[-1] - slopes @ mean))
