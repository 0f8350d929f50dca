"""Repeatable uniform draws from an md5 hash.

For a seed s, position i and cluster j the draw is u = (first six hex digits of
md5 of the text 's:i:j') / 2^24. It has the 24-bit resolution of a float32
uniform in [0, 1), is exact in float32, and is the same in every engine and on
every partitioning, unlike ``rand(seed)``.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_uniform(*parts: object) -> float:
    """u for the text of the parts joined by ':' (for example seed, i, j)."""
    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:6], 16) / float(1 << 24)


def md5_uniform_col(*parts: Column | str | int) -> Column:
    """The same draw as a column expression, for per-row sampling inside Spark."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 6), 16, 10).cast("double") / F.lit(float(1 << 24))


def draw_in_bounds(lo: float, hi: float, u: float) -> float:
    """lo + (hi - lo) * u with every operation rounded to float32."""
    lo32 = np.float32(lo)
    hi32 = np.float32(hi)
    with np.errstate(over="ignore", invalid="ignore"):
        span = np.float32(hi32 - lo32)
        step = np.float32(span * np.float32(u))
        return float(np.float32(lo32 + step))
