"""Ranking operators that stay parallel when keys are heavily skewed."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from signalmill.operators.partitioning import shuffle_width
from signalmill.workspace import materialize

Order = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id() stores the row's offset within its partition.
ROW_BITS = 33
SMALL_GROUP_ROWS = 32
MERGE_FAN_IN = 16


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked from 1 in ``rank_col``. ``order_by`` must be a total order.

    No task sorts all rows of a hot key. Each key is salted into buckets that are limited independently and then
    merged ``fan_in`` at a time, so a merge never receives more than ``fan_in * limit`` rows. Small limits skip
    salting because Spark's per-partition limit is sufficient.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= limit)

    n_buckets = shuffle_width(df) if limit > SMALL_GROUP_ROWS else 1
    salt = pmod(xxhash64(*df.columns), lit(n_buckets))
    while n_buckets > 1:
        df = limit_per_group(df, *keys, salt)
        n_buckets = math.ceil(n_buckets / fan_in)
        salt = floor(salt / fan_in)
    return limit_per_group(df, *keys)


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order_by`` order, ranked from 1 in ``rank_col``."""
    columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(struct(*columns))).alias("rows"))
    )
    return top_rows.select(posexplode("rows")).select(
        "col.*", (col("pos") + 1).alias(rank_col)
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers. ``order_by`` must be a total order.

    A row's number is its offset within its range partition plus the sizes of the preceding partitions, so only
    one count per partition is collected to the driver. The result stays in sorted order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = expr(
        f"array({offsets_sql})[{partition_id}] + (_id & {2**ROW_BITS - 1})"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_id")
