"""Descriptive statistics of one measure over its positive values.

The values are ``m`` as double over rows with ``m > 0``.  Moments come from
one aggregation; exact quantiles, median and mode come from the distributed
order statistics in :mod:`painel.operators.quantiles`.  Nothing is collected
to the driver except one-row results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import columns as C
from . import quantiles as Q

VALUE = "_v"

QUANTILE_PROBS = {"p10": 0.10, "q1": 0.25, "q2": 0.50, "q3": 0.75, "p90": 0.90}

SUMMARY_ORDER = [
    "n", "sum", "mean", "median", "mode", "std", "variance", "min", "max", "range",
    "q1", "q2", "q3", "iqr", "p10", "p90", "cv", "skewness", "kurtosis",
]


def positive_values(fact: DataFrame, m: str = C.QTD, keep: Sequence[str] = ()) -> DataFrame:
    """The measure as double (column ``_v``) over rows with m > 0."""
    m = C.measure(m)
    return fact.where(F.col(m) > 0).select(*keep, F.col(m).cast("double").alias(VALUE))


def _with_all(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _moments() -> list[Column]:
    v = F.col(VALUE)
    return [
        F.count(v).alias("n"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min_valor"),
        F.max(v).alias("max_valor"),
        F.var_samp(v).alias("variance"),
        F.stddev_samp(v).alias("std"),
        F.var_pop(v).alias("_m2"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    ]


def _shape(n: Column, m2: Column, g1: Column, g2: Column) -> tuple[Column, Column]:
    """Bias-corrected skewness and excess kurtosis from population moments;
    0 for constant input, NULL below 3 (skewness) and 4 (kurtosis) values."""
    nd = n.cast("double")
    skew = (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )
    kurt = (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    )
    return skew, kurt


def _cv(std: Column, mean: Column) -> Column:
    return F.when((mean > 0) & std.isNotNull(), std / mean * 100).otherwise(F.lit(0.0))


def basic_stats(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """n, total, mean, min and max; n = 0 and total = 0 with no values."""
    return positive_values(fact, m).agg(*_moments()).select("n", "total", "mean", "min_valor", "max_valor")


def dispersion(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """Sample std and variance, range and coefficient of variation."""
    r = positive_values(fact, m).agg(*_moments())
    return r.select(
        "std",
        "variance",
        (F.col("max_valor") - F.col("min_valor")).alias("range"),
        _cv(F.col("std"), F.col("mean")).alias("cv"),
    )


def shape_stats(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis."""
    r = positive_values(fact, m).agg(*_moments())
    skew, kurt = _shape(F.col("n"), F.col("_m2"), F.col("_g1"), F.col("_g2"))
    return r.select(skew.alias("skewness"), kurt.alias("kurtosis"))


def _order_stats(values: DataFrame, groups: list[str], probs: dict[str, float], with_mode: bool) -> DataFrame:
    """Exact quantiles and, if asked for, the mode."""
    qs = Q.exact_quantiles(values, VALUE, probs, groups)
    if with_mode:
        qs = qs.join(Q.mode_of(Q.value_counts(values, VALUE, groups), VALUE, groups), groups)
    return qs


def _one_row(values: DataFrame, keys: list[str], stats: DataFrame, columns: list[Column]) -> DataFrame:
    """Attach per-group order statistics to the per-group moments (left join,
    so an empty input still gives its one row of moments)."""
    moments = values.groupBy(*keys).agg(*_moments()) if keys != ["_all"] else values.agg(*_moments()).withColumn("_all", F.lit(0))
    return moments.join(stats, keys, "left").select(*columns)


def central_tendency(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """Mean, median (average of the two middle values for an even count) and
    mode (smallest value on ties); NULL with no values."""
    values, keys = _with_all(positive_values(fact, m), [])
    stats = _order_stats(values, keys, {"median": 0.5}, with_mode=True)
    return _one_row(values, keys, stats, [F.col("mean"), F.col("median"), F.col("mode")])


def quantiles(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """P10, Q1, Q2, Q3, P90 by linear interpolation, and the IQR."""
    values, keys = _with_all(positive_values(fact, m), [])
    stats = _order_stats(values, keys, QUANTILE_PROBS, with_mode=False)
    return _one_row(
        values, keys, stats,
        [F.col(k) for k in QUANTILE_PROBS] + [(F.col("q3") - F.col("q1")).alias("iqr")],
    )


def summary_table(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """The nineteen statistics as (ord, statistic, value) rows in fixed order."""
    values, keys = _with_all(positive_values(fact, m), [])
    probs = dict(QUANTILE_PROBS, median=0.5)
    stats = _order_stats(values, keys, probs, with_mode=True)
    skew, kurt = _shape(F.col("n"), F.col("_m2"), F.col("_g1"), F.col("_g2"))
    named = {
        "n": F.col("n").cast("double"),
        "sum": F.col("total"),
        "mean": F.col("mean"),
        "median": F.col("median"),
        "mode": F.col("mode"),
        "std": F.col("std"),
        "variance": F.col("variance"),
        "min": F.col("min_valor"),
        "max": F.col("max_valor"),
        "range": F.col("max_valor") - F.col("min_valor"),
        "q1": F.col("q1"),
        "q2": F.col("q2"),
        "q3": F.col("q3"),
        "iqr": F.col("q3") - F.col("q1"),
        "p10": F.col("p10"),
        "p90": F.col("p90"),
        "cv": _cv(F.col("std"), F.col("mean")),
        "skewness": skew,
        "kurtosis": kurt,
    }
    wide = _one_row(values, keys, stats, [named[s].cast("double").alias(s) for s in SUMMARY_ORDER])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(s).alias("statistic"), F.col(s).alias("value"))
        for i, s in enumerate(SUMMARY_ORDER)
    ])
    return wide.select(F.inline(entries)).orderBy("ord")


def histogram(fact: DataFrame, m: str = C.QTD, bins: int = 50, sample: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of the positive values (or of ``sample``'s),
    with the full data's mean and median on every row.

    Bin k (1-based) holds a + (k-1)w <= x < a + kw, with the maximum in the
    last bin; a single bin when all values are equal; no rows without values.
    The edges and markers are one-row aggregates used as literals, so the
    binning pass is a plain scan with a partial count per bin.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    binned = positive_values(sample if sample is not None else fact, m)
    spark = binned.sparkSession
    a, b = binned.agg(F.min(VALUE), F.max(VALUE)).first()
    out_schema = "bin int, lo double, hi double, count bigint, mean double, median double"
    if a is None:
        return spark.createDataFrame([], out_schema)
    markers = central_tendency(fact, m).first()
    mean, median = markers["mean"], markers["median"]
    n_bins = 1 if a == b else bins
    w = (b - a) / bins if n_bins > 1 else 0.0
    lit_a, lit_w = F.lit(float(a)), F.lit(float(w))

    def lo(k: Column) -> Column:
        return lit_a + (k - 1) * lit_w

    def hi(k: Column) -> Column:
        return lit_a + k * lit_w

    v = F.col(VALUE)
    if n_bins == 1:
        located = binned.select(F.lit(1).alias("bin"))
    else:
        guess = F.least(F.greatest(F.floor((v - lit_a) / lit_w).cast("int") + 1, F.lit(1)), F.lit(n_bins))
        located = binned.withColumn("_k0", guess).select(
            F.when((F.col("_k0") > 1) & (v < lo(F.col("_k0"))), F.col("_k0") - 1)
            .when((F.col("_k0") < n_bins) & (v >= hi(F.col("_k0"))), F.col("_k0") + 1)
            .otherwise(F.col("_k0"))
            .alias("bin")
        )
    counts = located.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            lo(F.col("bin")).alias("lo"),
            hi(F.col("bin")).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.lit(mean).cast("double").alias("mean"),
            F.lit(median).cast("double").alias("median"),
        )
        .orderBy("bin")
    )


def box_summary(fact: DataFrame, m: str = C.QTD, sample: DataFrame | None = None) -> DataFrame:
    """Box-plot figures per known region: quartiles, whiskers at the last
    values within 1.5 IQR, and the count beyond them."""
    src = sample if sample is not None else fact
    values = positive_values(src.where(C.known(C.REGIAO)), m, keep=[C.REGIAO])
    qs = _order_stats(values, [C.REGIAO], {"q1": 0.25, "median": 0.5, "q3": 0.75}, with_mode=False)
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per region: small enough to broadcast back to the values.
    fences = qs.select(
        C.REGIAO,
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lof"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hif"),
    )
    v = F.col(VALUE)
    # No value lies between a fence and its whisker, so the values beyond
    # the whiskers are exactly those beyond the fences: one pass does both.
    whiskers = (
        values.join(F.broadcast(fences), C.REGIAO)
        .groupBy(C.REGIAO)
        .agg(
            F.min(F.when(v >= F.col("_lof"), v)).alias("whisker_lo"),
            F.max(F.when(v <= F.col("_hif"), v)).alias("whisker_hi"),
            F.count(F.lit(1)).alias("n"),
            F.sum(((v < F.col("_lof")) | (v > F.col("_hif"))).cast("bigint")).alias("n_outliers"),
        )
    )
    return (
        qs.drop("_n")
        .join(whiskers, C.REGIAO)
        .select(C.REGIAO, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers")
        .orderBy(C.REGIAO)
    )


def extreme_outliers(fact: DataFrame, m: str = C.QTD, k: float = 3.0, n: int = 10) -> DataFrame:
    """The n largest rows above the upper fence Q3 + k IQR (ties by id).

    The fence is a one-row aggregate used as a literal, so the second pass
    filters at the Parquet scan and keeps only the top n."""
    m = C.measure(m)
    values, keys = _with_all(positive_values(fact, m), [])
    qs = _order_stats(values, keys, {"q1": 0.25, "q3": 0.75}, with_mode=False).first()
    schema = "rank int, id bigint, municipio string, uf string, regiao string, valor double, fence double"
    if qs is None:
        return fact.sparkSession.createDataFrame([], schema)
    fence = float(qs["q3"] + k * (qs["q3"] - qs["q1"]))
    above = fact.where((F.col(m) > 0) & (F.col(m).cast("double") > F.lit(fence))).select(
        C.ID, C.MUNICIPIO, C.UF, C.REGIAO, F.col(m).cast("double").alias("valor"), F.lit(fence).alias("fence")
    )
    from .reports import ranked

    order = [F.col("valor").desc(), F.col(C.ID).asc()]
    return ranked(above, order, n).select("rank", C.ID, C.MUNICIPIO, C.UF, C.REGIAO, "valor", "fence")


def approx_quantiles(fact: DataFrame, m: str = C.QTD, eps: float = 0.001) -> DataFrame:
    """Opt-in fast percentiles within rank error ``eps`` (values present in
    the data, no interpolation), for very large tables."""
    if not 0 < eps < 1:
        raise ValueError("eps must be in (0, 1)")
    accuracy = max(10000, int(10 / eps))
    probs = list(QUANTILE_PROBS.values())
    r = positive_values(fact, m).agg(F.percentile_approx(VALUE, probs, accuracy).alias("_q"))
    return r.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_PROBS)])
