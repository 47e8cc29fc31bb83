"""Bernoulli samples and train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int, key: list[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    Without ``key`` this is ``DataFrame.sample``: each row is kept
    independently, reproducibly for the same input layout and seed.  With
    ``key`` the decision is a hash of the key columns and the seed, so it does
    not depend on partitioning at all.
    """
    if key:
        return df.where(_unit_hash(key, seed) < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def _unit_hash(key: list[str], seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of the key columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def split_label(df: DataFrame, weights=(0.9, 0.1), seed: int = 12345,
                labels=("train", "test"), out: str = "split", key: list[str] | None = None) -> DataFrame:
    """Label every row with one of ``labels`` in proportion to ``weights``.

    The draw is ``rand(seed)`` evaluated straight after the input (or a hash of
    ``key``), so a recomputed task draws the same values and every row gets
    exactly one label: the parts are disjoint and together are the input.
    """
    total = float(sum(weights))
    u = _unit_hash(key, seed) if key else F.rand(seed)
    tagged = df.withColumn("_u", u)
    expr = None
    upper = 0.0
    for w, label in zip(weights, labels):
        upper += w / total
        cond = F.col("_u") < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    return tagged.withColumn(out, expr).drop("_u")
