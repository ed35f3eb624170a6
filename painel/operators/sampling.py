"""Repeatable simple random samples of exactly n rows.

Every row gets a 64-bit hash of (seed, key); the sample is the n rows with
the smallest hashes (ties by key).  The hash is a pure function of the row
key, so the same input, n and seed give the same rows on any cluster and
partitioning, and a new seed gives an independent draw.

To avoid funnelling n rows per partition into one task, the rows are first
cut at a hash threshold chosen so that a little more than n rows pass; the
final top-n then sorts only those.  The threshold is raised until at least
n rows pass, which keeps the result exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPAN = 2**64
_MIN = -(2**63)
_MAX = 2**63 - 1


def _hash(seed: int, key: Sequence[str]):
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: Sequence[str] = ("id",)) -> DataFrame:
    """Exactly min(n, rows) distinct rows of ``df`` (told apart by ``key``),
    each row equally likely, all columns unchanged."""
    if n < 0:
        raise ValueError("n must be >= 0")
    key = list(key)
    total = df.count()
    if total <= n:
        return df
    h = _hash(seed, key)
    frac = min(1.0, n / total * 1.05 + 6.0 * math.sqrt(n) / total + 64.0 / total)
    while True:
        threshold = min(_MAX, _MIN + int(frac * _SPAN))
        candidates = df.where(h <= F.lit(threshold)) if frac < 1.0 else df
        if frac >= 1.0 or candidates.count() >= n:
            break
        frac = min(1.0, frac * 2)
    order = [h.asc()] + [F.col(k).asc() for k in key]
    return candidates.orderBy(*order).limit(n)
