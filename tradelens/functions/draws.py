"""Reproducible keyed random draws.

A draw depends only on a seed, a stream name and a row key, so a signal gets
the same value whatever its partition, its batch or the order of rows.  The
first 13 hex digits of an MD5 digest are 52 random bits; adding one half and
dividing by 2^52 gives a uniform value strictly inside (0, 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def keyed_uniform(key: Column | str, stream: str, seed: int | Column = 42) -> Column:
    """Uniform draw in (0, 1) from the text ``'<seed>:<stream>:<key>'``."""
    k = F.col(key) if isinstance(key, str) else key
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(s.cast("string"), F.lit(f":{stream}:"), k.cast("string"))
    n = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return (n.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_standard_normal(key: Column | str, seed: int | Column = 42,
                          streams: tuple[str, str] = ("pips1", "pips2")) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(key, streams[0], seed)
    u2 = keyed_uniform(key, streams[1], seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
