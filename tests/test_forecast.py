"""Forecasts one month ahead: quality, independence of later months, and small tables."""

import os

import pytest
from pyspark.sql import functions as F

from painel import columns as C
from painel.operators import forecast
from painel.sources.tables import read_fact


def by_series(rows):
    return {(r["entidade"], r[C.SUBGRUPO]): r["forecast"] for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_naive_guess(spark, data_root, folder):
    found = forecast.demand_forecast(read_fact(spark, os.path.join(data_root, folder)))
    error = lambda c: F.sum(F.abs(F.log1p(c) - F.log1p("actual")))
    rows, ours, naive = found.agg(F.count("*"), error("forecast"), error("naive")).first()
    assert rows >= 300 and ours <= 0.8 * naive
    assert found.where("forecast is null or forecast < 0 or isnan(forecast)").count() == 0


def test_later_months_change_no_forecast(spark, data_root):
    fact = read_fact(spark, os.path.join(data_root, "sf0.001"))
    changed = fact.withColumn(C.QTD, F.when(F.col(C.PERIODO) >= "2025-06", F.col(C.QTD) * 50 + 3).otherwise(F.col(C.QTD)))
    given, other = (by_series(forecast.demand_forecast(f, "2025-06")) for f in (fact, changed))
    assert given and all(other[k] == v for k, v in given.items())


def test_constant_and_short_series(spark):
    schema = f"{C.ID} bigint, {C.MUNICIPIO} string, {C.CODIGO} string, {C.SUBGRUPO} string, {C.PERIODO} string, {C.QTD} bigint, {C.VALOR} double"
    rows = [("a", "2024-10", 7), ("a", "2024-11", 7), ("a", "2024-12", 7), ("b", "2024-12", 9), ("c", "2024-11", 4), ("d", "2024-12", 0), ("a", "unknown", 5)]
    fact = spark.createDataFrame([(i, n, None, "s", p, q, 0.0) for i, (n, p, q) in enumerate(rows)], schema)
    assert [tuple(r) for r in forecast.demand_forecast(fact).collect()] == [("a", "s", "2024-12", 7, 7, 7.0)]
    ahead = forecast.next_month(fact)
    assert by_series(ahead) == {("a", "s"): 7.0, ("b", "s"): 9.0, ("c", "s"): 4.0} and {r[C.PERIODO] for r in ahead.collect()} == {"2025-01"}
    assert forecast.demand_forecast(fact.where("false")).count() == 0
