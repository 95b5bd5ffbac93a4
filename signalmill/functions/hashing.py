"""Deterministic hashing for reproducible sampling based only on a row's key."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring, when

HASH_RANGE = 2**32


def draw(key: Column | str, seed: int) -> Column:
    """Hash ``key`` to an integer in ``[0, HASH_RANGE)``.

    Uses the first eight hex digits of the MD5 of ``<seed>:<key>``, so any SQL engine can reproduce the value.
    """
    digest = md5(concat_ws(":", lit(seed), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_train_test_split(
    key: Column | str, test_fraction: float, seed: int
) -> Column:
    """Assign approximately ``test_fraction`` of the keys to ``test`` and the rest to ``train``."""
    return when(draw(key, seed) < test_fraction * HASH_RANGE, "test").otherwise("train")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
