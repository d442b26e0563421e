"""Repeatable Bernoulli sampling by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_UNIT = 2 ** 53


def key_uniform(key, seed: int) -> Column:
    """A uniform value in [0, 1) derived from the key and the seed (same key, same value)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_UNIT)).cast("double") / float(_UNIT)


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key is kept; each distinct key is kept independently with ``fraction``."""
    return df.filter(key_uniform(key, seed) < fraction)
