"""Repeatable noise: a uniform draw that is a fixed function of (seed, region, ts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The perturbation factor lies in [LOW, HIGH) percent.
JITTER_LOW = 94.99
JITTER_HIGH = 105.99

_MANTISSA = 1 << 53


def uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) from a 64-bit hash of the seed and the columns.

    It depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def round_half_away(x: Column, digits: int = 1) -> Column:
    """Round to ``digits`` places, halves away from zero."""
    return F.round(x, digits)


def jitter(x: Column, u: Column, low: float = JITTER_LOW, high: float = JITTER_HIGH, digits: int = 1) -> Column:
    """``round(x * (u * (high - low) + low) / 100, digits)``; NULL stays NULL."""
    factor = (u * F.lit(high - low) + F.lit(low)) / F.lit(100.0)
    return round_half_away(x * factor, digits)
