"""Equi-joins that handle key skew on the larger side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType

from signalmill.operators.columns import temp_column_name
from signalmill.operators.partitioning import shuffle_width
from signalmill.sources.files import estimated_bytes

MAX_BROADCAST_BYTES = 32 * 2**20
# Safety factor for the optimizer's size estimates, which are based on compressed file sizes.
ESTIMATE_MARGIN = 16
HOT_KEY_SHARE = 0.01
MAX_SALTS = 1024


def _is_small(df: DataFrame) -> bool:
    if estimated_bytes(df) * ESTIMATE_MARGIN <= MAX_BROADCAST_BYTES:
        return True
    measured_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return measured_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within ``MAX_BROADCAST_BYTES``.

    The optimizer assumes that an aggregate of a large table is also large, and would shuffle the table to join it
    back. An aggregate that really is large still uses that shuffle join, with AQE splitting skewed partitions.
    """
    return broadcast(df) if _is_small(df) else df


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``skewed_df`` and replicating their ``lookup_df`` rows.

    Hot keys are detected with a bounded-size sketch. The salt is a hash of ``salt_by`` (default: all atomic columns).
    ``lookup_df`` may be a stream; Spark does not handle skew in streaming joins itself.
    """
    [hot_keys] = skewed_df.freqItems([key], HOT_KEY_SHARE).first()
    is_hot = isnull(key) | col(key).isin(hot_keys)
    n_salts = when(is_hot, min(shuffle_width(skewed_df), MAX_SALTS)).otherwise(1)
    salt = temp_column_name()
    atomic_columns = [
        f"`{field.name.replace('`', '``')}`"
        for field in skewed_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salted_df = skewed_df.withColumn(
        salt, pmod(F.hash(*(salt_by or atomic_columns)), n_salts)
    )
    replicated_df = lookup_df.withColumn(salt, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, salt], how).drop(salt)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join a materialized table with few rows per key. Broadcast it if small; otherwise use a salted join."""
    if _is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, "left", salt_by)


def with_lookup(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add the ``lookup_df`` row whose ``key`` column matches the given key as struct ``name``, or null if unmatched.

    The lookup columns are nested before the join, so the two tables may share column names.
    """
    join_key = temp_column_name()
    struct_df = lookup_df.select(col("key").alias(join_key), struct("*").alias(name))
    return lookup_join(df.withColumn(join_key, key), struct_df, join_key).drop(join_key)
