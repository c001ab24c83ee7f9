"""Seeded random draws derived from row keys.

``F.rand(seed)`` depends on how rows fall into partitions, so the same seed can
give different rows after a repartition. Here every draw is a hash of
``(seed, tag, key)``: the same seed and keys always give the same values, on any
number of executors, and draws with different tags are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_SPAN = float(2**_BITS)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform double in (0, 1) determined by the seed, a draw tag and the row keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)
    return (F.pmod(h, F.lit(2**_BITS)).cast("double") + F.lit(0.5)) / F.lit(_SPAN)


def uniform_int(seed: int, tag: str, low: Column | int, high: Column | int, *keys: Column | str) -> Column:
    """A uniform whole number in ``low..high`` inclusive (``high >= low``)."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    span = (hi - lo + F.lit(1)).cast("double")
    return (lo + F.floor(uniform(seed, tag, *keys) * span)).cast("long")


def normal(seed: int, tag: str, mean: float, std: float, *keys: Column | str) -> Column:
    """A normal draw N(mean, std) by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, f"{tag}:u1", *keys)
    u2 = uniform(seed, f"{tag}:u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(std)) * z


def clamp(col: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp to optional bounds; a null stays null (``greatest(NULL, 1)`` would be 1)."""
    out = col
    if low is not None:
        out = F.greatest(out, F.lit(low))
    if high is not None:
        out = F.least(out, F.lit(high))
    return F.when(col.isNull(), F.lit(None)).otherwise(out)


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Pick a label by cumulative weights from a uniform ``u`` in (0, 1)."""
    total = sum(w for _, w in choices)
    expr = None
    cumulative = 0.0
    for i, (label, weight) in enumerate(choices):
        cumulative += weight / total
        if i == len(choices) - 1:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        else:
            cond = u < F.lit(cumulative)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
