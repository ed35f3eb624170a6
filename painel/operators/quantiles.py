"""Exact order statistics without gathering a group's values in one place.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not fit a large table.  Here the table is read
twice instead.  The first time, rows are only counted per *monotone* bucket,
``floor(log2|x| * K)``, which tells the buckets that hold the wanted ranks.
The second time, only values of these buckets are counted and sorted.

The bucket is a pure function of the value, so a recomputed task assigns
the same buckets; nothing depends on partition ids or sampling.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets per binade: about 0.14 % relative width.
BUCKETS_PER_OCTAVE = 512
_OFFSET = 1100 * BUCKETS_PER_OCTAVE  # keeps the inner term positive down to 2**-1074
_NAN_BUCKET = 10 * _OFFSET


def monotone_bucket(v: Column) -> Column:
    """Non-decreasing bucket id of a double: negatives < 0 < positives."""
    inner = F.floor(F.log2(F.abs(v)) * F.lit(BUCKETS_PER_OCTAVE)) + F.lit(_OFFSET)
    return (
        F.when(F.isnan(v), F.lit(_NAN_BUCKET))
        .when(v > 0, inner)
        .when(v < 0, -inner)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def _group_key(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def value_counts(df: DataFrame, v: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct (group, value) pairs with their multiplicity ``_c``."""
    return df.where(F.col(v).isNotNull()).groupBy(*groups, v).agg(F.count(F.lit(1)).alias("_c"))


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """The two ranks that a quantile of ``n`` values lies between, and how far."""
    h = (n - 1) * p + 1
    return int(h), min(int(h) + 1, n), h - int(h)


def exact_quantiles(df: DataFrame, v: str, probs: Mapping[str, float], groups: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles (position h = (n-1)p + 1) per group.

    Returns one row per group that has values, with one double column per
    entry of ``probs`` plus ``_n``, the group's number of values.  The counts
    per bucket go through the driver, so groups should be few, like regions.
    """
    for p in probs.values():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability out of range: {p}")
    src, keys = _group_key(df.where(F.col(v).isNotNull()), groups)
    counted = src.groupBy(*keys, monotone_bucket(F.col(v)).alias("_b")).agg(F.count("*").alias("_c"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    buckets: dict[tuple, list] = {}
    for row in sorted(counted.collect(), key=lambda r: r["_b"]):
        buckets.setdefault(tuple(row[k] for k in keys), []).append(row)

    sizes = {group: sum(r["_c"] for r in rows) for group, rows in buckets.items()}
    ranges = set()
    for group, rows in buckets.items():
        ends = list(accumulate(r["_c"] for r in rows))
        for rank in {k for p in probs.values() for k in _ranks(sizes[group], p)[:2]}:
            i = bisect_left(ends, rank)
            ranges.add((*group, rows[i]["_lo"], rows[i]["_hi"], ends[i] - rows[i]["_c"], rank))
    kinds = [src.schema[k] for k in keys]
    number = src.schema[v].dataType
    wanted = T.StructType(kinds + [T.StructField("_lo", number), T.StructField("_hi", number), T.StructField("_before", T.LongType()), T.StructField("_k", T.LongType())])
    wanted = df.sparkSession.createDataFrame(list(ranges), wanted).groupBy(*keys, "_lo", "_hi", "_before").agg(F.collect_list("_k").alias("_ks"))

    # A few rows per group, whatever the number of values.
    named = wanted.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    inside = (F.col(v) >= F.col("_lo")) & (F.col(v) <= F.col("_hi"))
    for k in keys:
        inside = inside & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    values = src.join(F.broadcast(named), inside).groupBy(*keys, "_before", "_ks", v).agg(F.count("*").alias("_c"))
    run = Window.partitionBy(*keys, "_before").orderBy(v).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("_end", F.col("_before") + F.sum("_c").over(run))
    hit = F.filter("_ks", lambda k: (k <= F.col("_end")) & (k > F.col("_end") - F.col("_c")))
    found = {(*(r[k] for k in keys), r["_k"]): r[v] for r in values.select(*keys, v, F.explode(hit).alias("_k")).collect()}

    result = []
    for group, n in sizes.items():
        row = [n]
        for p in probs.values():
            low, high, part = _ranks(n, p)
            x1, x2 = found[(*group, low)], found[(*group, high)]
            row.append(float(x1 + part * (x2 - x1)))
        result.append((*(group if groups else ()), *row))
    columns = (kinds if groups else []) + [T.StructField("_n", T.LongType())] + [T.StructField(name, T.DoubleType()) for name in probs]
    return df.sparkSession.createDataFrame(result, T.StructType(columns))


def mode_of(counted: DataFrame, v: str, groups: Sequence[str] = ()) -> DataFrame:
    """Most frequent value per group, the smallest one on ties."""
    return counted.groupBy(*groups).agg(
        F.min_by(F.col(v), F.struct(-F.col("_c"), F.col(v))).alias("mode")
    )
