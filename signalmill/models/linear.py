"""Least squares, ridge, lasso and elastic net, solved exactly from sufficient statistics computed in Spark.

The rows are aggregated once into ``Moments``. Each row has one level of the wide (high-cardinality) column, so given
the shared weights, each wide weight depends only on its level's sums and is never collected to the driver. The shared
weights, one per numeric column and narrow (low-cardinality) level, are fitted in passes over those sums. A fit that
does not converge raises ``ConvergenceError``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from signalmill.models.design import FeatureSpec
from signalmill.models.moments import (
    CONSTANT,
    LABEL,
    LevelSums,
    Moments,
    add_up,
    soft_threshold,
)
from signalmill.operators.encoding import join_levels
from signalmill.session import side_by_side
from signalmill.sources.tables import create_local_table
from signalmill.workspace import materialize

WEIGHT_SCHEMA = "source_column string, level string, weight double"

# Directions with less than this fraction of a column's variance are left undetermined.
RANK_TOLERANCE = 1e-11
CONVERGENCE_TOLERANCE = 1e-11
MAX_SWEEPS = 100_000
MAX_PASSES = 2_000
# These two only affect the number of passes: how many columns the preconditioner solves jointly, and the minimum
# fraction of all rows a wide level needs for its sums to be collected to the driver in an L1 fit.
LEADING_COLUMNS = 256
FREQUENT_SHARE = 0.001


class ConvergenceError(ArithmeticError):
    """Raised when a solver reaches its iteration limit before the weights converge."""


@dataclass(frozen=True)
class Penalty:
    """Regularization term added to the loss ``SSE / (2 n)``: ``l1 * sum(|w|) + l2 / 2 * sum(w * w)``.

    ``per_row=False`` divides both by ``n``, which is how the strength of a ridge penalty is usually stated.
    """

    l1: float = 0.0
    l2: float = 0.0
    per_row: bool = True


LEAST_SQUARES = Penalty()


def ridge(alpha: float = 1.0) -> Penalty:
    return Penalty(l2=alpha, per_row=False)


def elastic_net(alpha: float = 1.0, l1_ratio: float = 0.5) -> Penalty:
    return Penalty(l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio))


def lasso(alpha: float = 1.0) -> Penalty:
    return elastic_net(alpha, l1_ratio=1.0)


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a weight per numeric column, and a table of one-hot weights that also serves as the encoding."""

    intercept: float
    slopes: dict[str, float]
    flags: DataFrame

    def predict(self, df: DataFrame, categorical: tuple[str, ...]) -> DataFrame:
        """Add ``predicted``, and a ``<column>_weight`` per categorical column that is null for unseen levels."""
        for column in categorical:
            df = join_levels(df, column, self.flags, "weight", f"{column}_weight")
        terms = [col(column) * slope for column, slope in self.slopes.items()]
        terms += [zeroifnull(f"{column}_weight") for column in categorical]
        return df.withColumn("predicted", reduce(add, terms, lit(self.intercept)))

    def as_table(self) -> DataFrame:
        """Return the model as ``WEIGHT_SCHEMA`` rows. Numeric columns have no level; the intercept has no column."""
        dense_rows = [
            (None, None, self.intercept),
            *((column, None, slope) for column, slope in self.slopes.items()),
        ]
        return create_local_table(
            self.flags.sparkSession, dense_rows, WEIGHT_SCHEMA
        ).unionByName(self.flags)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from ``as_table()`` output saved as Parquet."""
        weights_df = spark.read.schema(WEIGHT_SCHEMA).parquet(path)
        slopes = dict(
            weights_df.filter("level IS NULL")
            .select("source_column", "weight")
            .collect()
        )
        return cls(
            slopes.pop(None),
            dict(sorted(slopes.items())),
            weights_df.filter("level IS NOT NULL"),
        )


def _preconditioner(
    moments: Moments, l2: float
) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """Return a preconditioner and the right-hand side for the normal equations with the wide weights eliminated.

    The preconditioner inverts the block of leading columns exactly and uses a diagonal approximation for the rest.
    """
    width = moments.width
    n_leading = min(moments.width, max(LEADING_COLUMNS, len(moments.dense)))

    def compute_schur_correction(batch: pa.RecordBatch) -> np.ndarray:
        sums = LevelSums.of(batch["sums"])
        scaled = sums.amounts / np.sqrt(sums.counts + l2)[sums.rows]
        is_leading = sums.columns < n_leading
        matrix = np.bincount(
            (sums.rows * n_leading + sums.columns)[is_leading],
            scaled[is_leading],
            len(batch) * n_leading,
        )
        matrix = matrix.reshape(-1, n_leading)
        rhs_correction = np.bincount(
            sums.columns, scaled * matrix[sums.rows, LABEL], width
        )
        return np.concatenate(
            [
                rhs_correction,
                np.bincount(sums.columns, scaled**2, width),
                (matrix.T @ matrix).ravel(),
            ]
        )

    corrections = add_up(
        moments.levels.select("sums"),
        compute_schur_correction,
        2 * width + n_leading**2,
    )
    rhs_correction, diag_correction, block_correction = np.split(
        corrections, [width, 2 * width]
    )
    penalties = l2 * (np.arange(width) > CONSTANT)
    diagonal = moments.squares() + penalties
    block = np.array(
        [
            moments.products(np.eye(1, width, column)[0])[:n_leading]
            for column in range(n_leading)
        ]
    )
    block = (
        block
        + np.diag(penalties[:n_leading])
        - block_correction.reshape(n_leading, n_leading)
    )[CONSTANT:, CONSTANT:]
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))[CONSTANT:n_leading]
    eigvals, eigvecs = np.linalg.eigh(block / np.outer(scale, scale))
    inv_factor = (
        eigvecs[:, eigvals > RANK_TOLERANCE]
        / np.sqrt(eigvals[eigvals > RANK_TOLERANCE])
        / scale[:, None]
    )
    curvature = np.where(
        diagonal - diag_correction > RANK_TOLERANCE * diagonal,
        diagonal - diag_correction,
        np.inf,
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                [0.0],
                inv_factor @ (inv_factor.T @ residual[CONSTANT:n_leading]),
                residual[n_leading:] / curvature[n_leading:],
            ]
        )

    return precondition, moments.products(np.eye(1, width, LABEL)[0]) - rhs_correction


def _solve_ridge(moments: Moments, l2: float) -> np.ndarray:
    """Fit the shared weights without an L1 penalty by conjugate gradients. One step suffices with few narrow levels."""
    precondition, residual = _preconditioner(moments, l2)
    weights = -np.eye(1, moments.width, LABEL)[0]
    penalties = l2 * (np.arange(moments.width) > CONSTANT)
    direction = precondition(residual)
    for _ in range(MAX_PASSES):
        residual_norm_sq = residual @ precondition(residual)
        if residual_norm_sq <= CONVERGENCE_TOLERANCE**2 * moments.dense[LABEL, LABEL]:
            if not l2:
                # The intercept is not identifiable here. Zero-sum residuals give unseen levels the average effect.
                weights[CONSTANT] -= (
                    moments.products(weights)[CONSTANT] / moments.n_rows
                )
            return weights
        hessian_product = (
            moments.products(direction)
            + penalties * direction
            + moments.explained(direction, 0.0, l2)
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        direction = (
            precondition(residual)
            + residual @ precondition(residual) / residual_norm_sq * direction
        )
    raise ConvergenceError(
        f"conjugate gradients did not converge in {MAX_PASSES} passes"
    )


def _run_coordinate_descent(
    moments: Moments,
    initial_weights: np.ndarray,
    frequent_sums: LevelSums,
    rare_explained: np.ndarray,
    l1: float,
    l2: float,
):
    """Run coordinate descent on the shared weights and frequent levels, holding the rare levels' contribution fixed."""
    weights = initial_weights.copy()
    diagonal = moments.squares()
    # The one-hot flags of a column are mutually exclusive, so they can be updated together.
    coordinate_blocks = [
        *np.flatnonzero(moments.dense.diagonal()[CONSTANT + 1 :]) + CONSTANT + 1,
        *moments.group_columns.T,
    ]
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        explained = rare_explained + frequent_sums.explained(weights, l1, l2)
        weights[CONSTANT] -= (moments.products(weights) + explained)[
            CONSTANT
        ] / moments.n_rows
        for columns in coordinate_blocks:
            residual_correlation = (
                diagonal * weights - moments.products(weights) - explained
            )[columns]
            weights[columns] = soft_threshold(residual_correlation, l1) / (
                diagonal[columns] + l2
            )
        if (
            np.max((weights - prev_weights) ** 2 * diagonal)
            <= (CONVERGENCE_TOLERANCE / 10) ** 2 * diagonal[LABEL]
        ):
            return weights
    raise ConvergenceError(
        f"coordinate descent did not converge in {MAX_SWEEPS} sweeps"
    )


def _solve_elastic_net(moments: Moments, l1: float, l2: float) -> np.ndarray:
    """Fit the shared weights with an L1 penalty by block descent. One pass suffices if all rare levels are zeroed."""
    min_count = FREQUENT_SHARE * moments.n_rows
    frequent_sums = LevelSums.of(
        moments.levels.filter(col("count") >= min_count)
        .toArrow()["sums"]
        .combine_chunks()
    )
    weights = -np.eye(1, moments.width, LABEL)[0]
    rare_explained = np.zeros(moments.width)
    diagonal = moments.squares()
    for _ in range(MAX_PASSES):
        weights = _run_coordinate_descent(
            moments, weights, frequent_sums, rare_explained, l1, l2
        )
        prev_explained = rare_explained
        rare_explained = moments.explained(weights, l1, l2, below_count=min_count)
        if np.all(
            (rare_explained - prev_explained) ** 2
            <= CONVERGENCE_TOLERANCE**2 * diagonal * diagonal[LABEL]
        ):
            return weights
    raise ConvergenceError(f"block descent did not converge in {MAX_PASSES} passes")


def _fit(moments: Moments, penalty: Penalty) -> LinearModel:
    design, means = moments.design, moments.means
    l1, l2 = (
        strength * (moments.n_rows if penalty.per_row else 1)
        for strength in (penalty.l1, penalty.l2)
    )
    weights = _solve_elastic_net(moments, l1, l2) if l1 else _solve_ridge(moments, l2)
    constant, *feature_weights = weights[CONSTANT:].tolist()
    slopes = dict(zip(design.numeric, feature_weights))
    intercept = (
        means[design.label]
        + constant
        - sum(slope * means[name] for name, slope in slopes.items())
    )

    def compute_wide_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide_weights = LevelSums.of(batch["sums"]).weights(weights, l1, l2)
            yield pa.record_batch(
                {
                    "source_column": [design.wide] * len(wide_weights),
                    "level": batch["level"],
                    "weight": wide_weights,
                }
            )

    narrow_rows = [
        (*flag, weight)
        for flag, weight in zip(moments.flags, feature_weights[len(slopes) :])
    ]
    wide_df = materialize(
        moments.levels.mapInArrow(compute_wide_weights, WEIGHT_SCHEMA)
    )
    return LinearModel(
        intercept,
        slopes,
        wide_df.unionByName(
            create_local_table(wide_df.sparkSession, narrow_rows, WEIGHT_SCHEMA)
        ),
    )


def fit_linear(
    df: DataFrame, design: FeatureSpec, *penalties: Penalty
) -> list[LinearModel]:
    """Fit one model per penalty from the same moments. Return an empty list if there are no training rows.

    The intercept is not penalized, and features are not standardized for the penalty.
    """
    moments = Moments.of(df, design)
    if moments is None:
        return []
    with side_by_side(df.sparkSession) as submit:
        futures = [submit(_fit, moments, penalty) for penalty in penalties]
    return [future.result() for future in futures]
