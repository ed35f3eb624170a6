"""Forecasts of the approved count, one month ahead, for every municipality and subgroup.

One linear model serves all series.  It works on logarithms and starts from a
series' mean; how far to go from there towards its latest value, its last
three and its value a year before is learned from all earlier months at once.
Spark adds up the sums that least squares needs, so only a few numbers reach
the driver, whatever the number of series.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C
from ..session import stage
from .pages import monthly_variation

SERIES = ["entidade", C.SUBGRUPO]
FEATURES = ["_last", "_recent", "_year_ago", "_one"]


def month_number(period: Column) -> Column:
    """Months since year 0 of a ``YYYY-MM`` text."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def month_text(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def history(fact: DataFrame) -> DataFrame:
    """Each series' months with a positive count, as ``_month`` and ``_count``.
    Staged, as a forecast reads them several times."""
    rows = monthly_variation(fact).where(F.col(C.QTD) > 0)
    return stage(rows.select(*SERIES, month_number(F.col(C.PERIODO)).alias("_month"), F.col(C.QTD).alias("_count")), "history")


def forecast_month(known: DataFrame, month: int) -> DataFrame:
    """A ``forecast`` for each series with a month before ``month``, and its
    latest count before that (``naive``).  Later months have no influence."""
    earlier = known.where(F.col("_month") < month)
    asked = earlier.select(*SERIES).distinct().select(*SERIES, F.lit(month).alias("_month"), F.lit(None).cast("long").alias("_count"))
    value = F.log1p("_count")
    series = Window.partitionBy(*SERIES).orderBy("_month")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    rows = earlier.unionByName(asked).select(
        *SERIES, "_month", value.alias("_value"), F.avg(value).over(before).alias("_mean"), F.lag("_count").over(series).alias("naive"),
        F.avg(value).over(series.rowsBetween(-3, -1)).alias("_recent"), F.first(value).over(series.rangeBetween(-12, -12)).alias("_year_ago"))
    away = lambda c: (F.coalesce(c, F.col("_mean")) - F.col("_mean"))
    rows = rows.where("_mean is not null").select(
        *SERIES, "_month", "naive", "_mean", (F.col("_value") - F.col("_mean")).alias("_away"), away(F.log1p("naive")).alias("_last"),
        away(F.col("_recent")).alias("_recent"), away(F.col("_year_ago")).alias("_year_ago"), F.lit(1.0).alias("_one"))
    weights = _least_squares(rows.where(F.col("_month") < month))
    guess = F.col("_mean")
    for name, weight in zip(FEATURES, weights):
        guess = guess + F.col(name) * float(weight)
    # Rounded, as sums of fractions depend on the order in which tasks finish.
    return rows.where(F.col("_month") == month).select(*SERIES, "naive", F.round(F.greatest(F.expm1(guess), F.lit(0.0)), 3).alias("forecast"))


def _least_squares(rows: DataFrame) -> np.ndarray:
    """The weights of ``FEATURES`` that come closest to ``_away``; 0 where nothing tells."""
    names = [*FEATURES, "_away"]
    sums = rows.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in FEATURES for b in names]).first()
    table = np.array(sums, dtype=float).reshape(len(FEATURES), len(names))
    return np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-9)[0]


def demand_forecast(fact: DataFrame, target: str | None = None) -> DataFrame:
    """How a forecast for the month ``target`` (by default the latest one)
    compares with what came: ``actual``, the ``naive`` guess that nothing
    changes, and the ``forecast``, for each series with a count in that month
    and in an earlier one."""
    known = history(fact)
    month = known.agg(F.max("_month")).first()[0] if target is None else int(target[:4]) * 12 + int(target[5:7]) - 1
    came = known.where(F.col("_month") == month).select(*SERIES, F.col("_count").alias("actual"))
    found = came.join(forecast_month(known, month or 0), SERIES)
    return found.select(*SERIES, F.lit(month_text(month or 0)).alias(C.PERIODO), "actual", "naive", "forecast")


def next_month(fact: DataFrame) -> DataFrame:
    """Forecasts of every series for the month after the latest one."""
    known = history(fact)
    month = (known.agg(F.max("_month")).first()[0] or 0) + 1
    return forecast_month(known, month).select(*SERIES, F.lit(month_text(month)).alias(C.PERIODO), "forecast")
