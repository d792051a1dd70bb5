"""Keyed random draws: every value is a pure function of (seed, tag, key).

A draw never depends on partitioning, row order, retries or the session time
zone, so a lost executor recomputes exactly the same rows, and repeated rows of
one key get the same draw. This is counter-based generation (Salmon et al.,
"Parallel Random Numbers: As Easy as 1, 2, 3", SC 2011).

``h`` is the first 13 hex digits (52 bits) of ``md5(seed:tag:key...)`` and
``u = (h + 0.5) / 2^52`` lies strictly inside (0, 1). The same expression in
DuckDB is ``('0x' || substr(md5(concat_ws(':', seed, tag, key)), 1, 13))::BIGINT``,
which makes draws checkable against SQL. ``method="xxhash64"`` is a faster
alternative for bulk generation; it yields different (equally valid) data.

Give every draw its own tag: a shared tag silently correlates columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)
_MASK_52 = (1 << 52) - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(key) -> list[Column]:
    if isinstance(key, (list, tuple)):
        return [_col(k) for k in key]
    return [_col(key)]


def hash52(seed: int, tag: str, key, method: str = "md5") -> Column:
    """52-bit non-negative BIGINT hash of (seed, tag, key...)."""
    keys = _keys(key)
    if method == "md5":
        text = F.concat_ws(":", F.lit(str(int(seed))), F.lit(tag), *[k.cast("string") for k in keys])
        return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    if method == "xxhash64":
        return F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys).bitwiseAND(F.lit(_MASK_52))
    raise ValueError(f"unknown hash method {method!r}")


def uniform(seed: int, tag: str, key, method: str = "md5") -> Column:
    """Uniform double strictly inside (0, 1)."""
    return (hash52(seed, tag, key, method).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def standard_normal(seed: int, tag: str, key, method: str = "md5") -> Column:
    """Standard normal by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, f"{tag}#n1", key, method)
    u2 = uniform(seed, f"{tag}#n2", key, method)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_int(seed: int, tag: str, key, lo: int, hi: int, method: str = "md5") -> Column:
    """Integer uniform in [lo, hi); ``hi`` is never returned."""
    lo, hi = int(lo), int(hi)
    if lo >= hi:
        raise ValueError(f"uniform_int needs lo < hi, got [{lo}, {hi})")
    return (F.lit(lo) + F.floor(uniform(seed, tag, key, method) * F.lit(float(hi - lo)))).cast("bigint")


def bernoulli(seed: int, tag: str, key, p: float, method: str = "md5") -> Column:
    """True with probability ``p`` (never null). p = 0 never, p = 1 always."""
    p = float(p)
    if not 0.0 <= p <= 1.0 or math.isnan(p):
        raise ValueError(f"probability must lie in [0, 1], got {p}")
    return uniform(seed, tag, key, method) < F.lit(p)


def check_weights(values: Sequence[str], weights: Sequence[float]) -> list[tuple[str, float]]:
    """Validate a discrete distribution; returns (value, weight) pairs with weight > 0."""
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    pairs = []
    for v, w in zip(values, weights):
        if w is None or (isinstance(w, float) and math.isnan(w)) or w < 0:
            raise ValueError(f"weight of {v!r} must be a non-negative number, got {w!r}")
        if w > 0:
            pairs.append((v, float(w)))
    if not pairs:
        raise ValueError("all weights are zero")
    return pairs


def weighted_choice(seed: int, tag: str, key, values: Sequence[str], weights: Sequence[float],
                    method: str = "md5") -> Column:
    """Label drawn with replacement in proportion to ``weights``.

    The label's place is the number of cumulative weights that one draw reaches;
    every term reads the same draw, so Spark computes its hash once. Zero-weight
    values are never drawn.
    """
    pairs = check_weights(values, weights)
    scaled = uniform(seed, tag, key, method) * F.lit(sum(w for _, w in pairs))
    place, reached = F.lit(1), 0.0
    for _, weight in pairs[:-1]:
        reached += weight
        place = place + (scaled >= F.lit(reached)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v, _ in pairs]), place)


def lognormal(seed: int, tag: str, key, mu: float, sigma: float, method: str = "md5") -> Column:
    """exp(mu + sigma * Z), Z a keyed standard normal (unrounded)."""
    return F.exp(F.lit(float(mu)) + F.lit(float(sigma)) * standard_normal(seed, tag, key, method))


def lognormal_cents(seed: int, tag: str, key, mu: float, sigma: float, method: str = "md5") -> Column:
    """Lognormal amount rounded half away from zero to two decimals."""
    return F.round(lognormal(seed, tag, key, mu, sigma, method), 2)


def random_timestamp(seed: int, tag: str, key, start_epoch: int, end_epoch: int, method: str = "md5") -> Column:
    """Uniform whole second in [start_epoch, end_epoch) as UTC ISO text."""
    from tenantlab.functions.isotime import format_iso

    return format_iso(uniform_int(seed, tag, key, start_epoch, end_epoch, method))
