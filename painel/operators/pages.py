"""Whole dashboard pages as one table each, and month-on-month variation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C
from . import reports, stats
from .consolidate import GROUP, deal_rows, merge_measures

VALID_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def home_page(fact: DataFrame) -> DataFrame:
    """The home page's figures for the rows given, as (section, ord, label,
    value): the indicators ('kpi'), the count per month ('periodo') and per
    known region, largest first ('regiao').  Without rows only the indicators
    are returned, all 0."""
    figures = reports.kpis(fact)
    named = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in figures.columns])
    indicators = figures.select(F.posexplode(named).alias("at", "f")).select(
        F.lit("kpi").alias("section"), (F.col("at") + 1).alias("ord"), "f.label", "f.value")
    total = F.coalesce(F.sum(C.QTD), F.lit(0)).cast("double").alias("value")

    def section(rows: DataFrame, column: str, order: list[Column]) -> DataFrame:
        totals = rows.groupBy(F.col(column).alias("label")).agg(total)
        return totals.select(F.lit(column).alias("section"), F.row_number().over(Window.orderBy(*order)).alias("ord"), "label", "value")

    months = section(fact, C.PERIODO, [F.col("label")])
    regions = section(fact.where(C.known(C.REGIAO)), C.REGIAO, [F.col("value").desc(), F.col("label")])
    return indicators.unionByName(months).unionByName(regions)


def statistics_page(fact: DataFrame, m: str = C.VALOR) -> DataFrame:
    """The statistics page of a measure over its positive values, one row per
    figure: (section, ord, label, uf, regiao, statistic, value).  Sections are
    the summary, regions, the 10 leading states, the 15 leading subgroups,
    months and the 10 largest extreme values; ``ord`` is the rank in each."""
    months = reports.monthly_stats(fact, m).withColumn("rank", F.row_number().over(Window.orderBy(C.PERIODO)))
    parts = [
        ("region", reports.region_stats(fact, m), C.REGIAO, ["n", "total", "mean", "min_valor", "max_valor"]),
        ("state", reports.top_states(fact, m), C.UF, ["n_registros", "total", "mean", "municipios"]),
        ("subgroup", reports.top_subgroup_stats(fact, m), C.SUBGRUPO, ["n_registros", "total", "mean"]),
        ("month", months, C.PERIODO, ["total", "municipios_ativos", "mean"]),
        ("outlier", stats.extreme_outliers(fact, m), C.MUNICIPIO, ["valor", "fence"]),
    ]
    none = F.lit(None).cast("string")
    page = stats.summary_table(fact, m).select(
        F.lit("summary").alias("section"), F.col("ord").cast("int").alias("ord"), none.alias("label"),
        none.alias(C.UF), none.alias(C.REGIAO), "statistic", "value")
    for section, table, label, figures in parts:
        named = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value")) for c in figures])
        place = [(F.col(c) if c in table.columns else none).alias(c) for c in (C.UF, C.REGIAO)]
        rows = table.select(F.col("rank").alias("ord"), F.col(label).alias("label"), *place, F.explode(named).alias("f"))
        page = page.unionByName(rows.select(F.lit(section).alias("section"), "ord", "label", C.UF, C.REGIAO, "f.statistic", "f.value"))
    return page


def monthly_variation(fact: DataFrame) -> DataFrame:
    """Each municipality's measures per subgroup and month, with their change
    in percent against the month before (``_mes_pct``) and the same month a
    year earlier (``_ano_pct``).

    Rows are first consolidated, with white space in subgroup names evened
    out.  A change is NULL unless both months have a positive value, as 0 also
    means missing; an older month never stands in for an absent one.  Rows
    without a valid month are left out.
    """
    even = F.trim(F.regexp_replace(C.SUBGRUPO, r"\s+", " "))
    needed = fact.select(C.ID, C.MUNICIPIO, C.CODIGO, even.alias(C.SUBGRUPO), C.PERIODO, C.QTD, C.VALOR)
    # The months of a municipality stay together from here on, so the rows are shuffled only once.
    dealt = deal_rows(needed.where(F.col(C.PERIODO).rlike(VALID_MONTH)), fact.count(), months_apart=False)
    merged = merge_measures(dealt, dealt_by=GROUP)
    month = F.substring(C.PERIODO, 1, 4).cast("int") * 12 + F.substring(C.PERIODO, 6, 2).cast("int")
    entity = F.coalesce(C.blank_to_null(C.CODIGO), F.col(C.MUNICIPIO)).alias("entidade")
    rows = merged.select(GROUP, entity, C.SUBGRUPO, C.PERIODO, C.QTD, F.col(C.VALOR).cast("double").alias(C.VALOR), month.alias("_month"))
    series = Window.partitionBy(GROUP, "entidade", C.SUBGRUPO).orderBy("_month")

    def change(measure: str, months: int) -> Column:
        now, before = F.col(measure), F.first(measure).over(series.rangeBetween(-months, -months))
        return F.when((now > 0) & (before > 0), 100.0 * (now - before) / before)

    return rows.select(
        "entidade", C.SUBGRUPO, C.PERIODO, C.QTD, C.VALOR,
        change(C.QTD, 1).alias("qtd_mes_pct"), change(C.QTD, 12).alias("qtd_ano_pct"),
        change(C.VALOR, 1).alias("valor_mes_pct"), change(C.VALOR, 12).alias("valor_ano_pct"),
    )
