"""k-nearest-neighbour regression over numeric and one-hot features, without an all-pairs comparison.

Each mismatched categorical column adds a constant to the squared distance. A row's nearest neighbours are therefore
among its nearest by numeric features alone within some *scope*: either all rows, or the rows that match it on a
subset of the categorical columns. Each scope is a plain Euclidean search that spatial partitioning prunes well.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    explode,
    isnotnull,
    isnull,
    min_by,
    struct,
    to_json,
)

from signalmill.models.design import FeatureSpec
from signalmill.operators.proximity import (
    ROWS_PER_TASK,
    SearchConfig,
    nearest_candidates,
)
from signalmill.operators.ranking import top_per_key

# The one-hot vectors of two different categories differ in two positions.
SQUARED_MISMATCH = 2
APPROXIMATE_OVERSAMPLING = 2


def nearest_neighbours(
    df: DataFrame,
    spec: FeatureSpec,
    k: int,
    exact: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find the ``k`` nearest training rows for each unlabelled row, breaking ties by lowest key.

    Returns the row's passthrough columns with ``neighbour_rank``, ``neighbour_id``, ``neighbour_label`` and the exact
    ``distance``. If ``exact`` is false, only the global scope is searched: the ``k`` are chosen from the ``2 * k``
    nearest by numeric features, which loses little accuracy when those features dominate the distance.
    """
    subset_sizes = range(len(spec.categorical) + 1 if exact else 1)
    column_subsets = [
        columns
        for size in subset_sizes
        for columns in combinations(spec.categorical, size)
    ]
    scopes = array(*(to_json(struct(*columns)) for columns in column_subsets))
    scoped_df = df.select(
        "*", explode(scopes).alias("scope"), array(*spec.numeric).alias("point")
    )
    place = struct("scope", "point").alias("place")
    search = SearchConfig(
        len(spec.numeric),
        k if exact else APPROXIMATE_OVERSAMPLING * k,
        rows_per_task=rows_per_task,
    )

    # Among training rows with the same scope and point, only the first search.k by key can be neighbours.
    items_df = top_per_key(
        scoped_df.filter(isnotnull(spec.label)),
        ["scope", "point"],
        [spec.key],
        search.k,
        "_copy",
    )
    passthrough = df.drop(spec.label, *spec.features).columns
    pairs_df = nearest_candidates(
        scoped_df.filter(isnull(spec.label)).select(
            place, struct(*passthrough, *spec.categorical).alias("query")
        ),
        items_df.select(
            place, struct(spec.key, spec.label, *spec.categorical).alias("item")
        ),
        search,
    )
    mismatches = " + ".join(
        f"int(query.{column} != item.{column})" for column in spec.categorical
    )
    candidates_df = pairs_df.selectExpr(
        *(f"query.{column}" for column in passthrough),
        f"item.{spec.key} AS neighbour_id",
        f"item.{spec.label} AS neighbour_label",
        f"sqrt(distance * distance + {SQUARED_MISMATCH} * ({mismatches})) AS distance",
    )
    distinct_df = candidates_df.repartition(spec.key).distinct()
    return top_per_key(
        distinct_df, [spec.key], ["distance", "neighbour_id"], k, "neighbour_rank"
    )


def predict_by_neighbours(neighbours_df: DataFrame) -> DataFrame:
    """Aggregate ``nearest_neighbours`` into ``predicted`` (mean label), ``nearest_id`` and ``reach`` (max distance)."""
    passthrough = neighbours_df.drop(
        "neighbour_rank", "neighbour_id", "neighbour_label", "distance"
    ).columns
    return neighbours_df.groupBy(*passthrough).agg(
        avg("neighbour_label").alias("predicted"),
        min_by("neighbour_id", "neighbour_rank").alias("nearest_id"),
        F.max("distance").alias("reach"),
    )
