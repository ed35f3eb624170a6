"""Dashboard indicators, views, series and rankings over the fact table.

Every function takes a fact DataFrame (stored rows, or any filtered subset)
and returns a small result DataFrame.  All of them are one scan with a
partial (map-side) aggregation followed by one shuffle of the grouped
partial results; rankings then keep only the top rows with a bounded
``orderBy().limit()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C


def _sum0(c: str | Column, cast: str) -> Column:
    """Sum with NULL treated as 0 and 0 for an empty input."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c.cast(cast)), F.lit(0).cast(cast))


def _mean2(total: Column, n: Column) -> Column:
    """Mean rounded to 2 decimals, halves away from zero."""
    return F.round(total / n, 2)


def ranked(df: DataFrame, order: list[Column], n: int | None, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows in ``order`` and number them 1..n.

    ``order`` must be a total order (it ends with the group key), so the
    ranking is the same on every run and partitioning.  The limit runs as a
    per-partition top-n followed by one merge of at most n rows per partition.
    """
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def kpis(fact: DataFrame, with_subgroups: bool = True) -> DataFrame:
    """Headline indicators: rows, both totals and distinct municipalities,
    states, months and subgroups.  Distinct municipalities are counted by
    name; '' and NULL states are not counted.

    Each distinct count is its own single-column aggregation (partial on the
    map side), so no fact row is expanded; the one-row results are stacked
    and folded into one row.
    """
    totals = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        _sum0(C.QTD, "bigint").alias("total_qtd"),
        _sum0(C.VALOR, "double").alias("total_valor"),
    )
    distinct = [
        ("total_municipios", F.col(C.MUNICIPIO)),
        ("total_ufs", F.when(C.known(C.UF), F.col(C.UF))),
        ("total_periodos", F.col(C.PERIODO)),
    ]
    if with_subgroups:
        distinct.append(("total_subgrupos", F.col(C.SUBGRUPO)))
    stacked = totals.select(
        F.lit("totals").alias("_name"), "total_registros", "total_qtd", "total_valor",
        F.lit(None).cast("bigint").alias("_n"),
    )
    for name, c in distinct:
        one = fact.select(c.alias("_v")).where(F.col("_v").isNotNull()).distinct().agg(F.count(F.lit(1)).alias("_n"))
        stacked = stacked.unionByName(
            one.select(
                F.lit(name).alias("_name"),
                F.lit(None).cast("bigint").alias("total_registros"),
                F.lit(None).cast("bigint").alias("total_qtd"),
                F.lit(None).cast("double").alias("total_valor"),
                "_n",
            )
        )
    return stacked.agg(
        F.max("total_registros").alias("total_registros"),
        F.max("total_qtd").alias("total_qtd"),
        F.max("total_valor").alias("total_valor"),
        *[F.max(F.when(F.col("_name") == name, F.col("_n"))).cast("bigint").alias(name) for name, _ in distinct],
    )


def load_summary(fact: DataFrame) -> DataFrame:
    """Post-load audit: the indicators of :func:`kpis` without subgroups."""
    return kpis(fact, with_subgroups=False)


def by_state_month(fact: DataFrame) -> DataFrame:
    """The state view: per stored (uf, regiao, periodo), both sums and the
    distinct municipalities and subgroups.  NULL and '' are groups."""
    return fact.groupBy(C.UF, C.REGIAO, C.PERIODO).agg(
        _sum0(C.QTD, "bigint").alias("total_quantidade"),
        _sum0(C.VALOR, "double").alias("total_valor"),
        F.count_distinct(F.col(C.MUNICIPIO)).alias("num_municipios"),
        F.count_distinct(F.col(C.SUBGRUPO)).alias("num_subgrupos"),
    )


def by_region_month(fact: DataFrame) -> DataFrame:
    """The region view: per stored (regiao, periodo), both sums and the
    distinct known states and municipalities."""
    return fact.groupBy(C.REGIAO, C.PERIODO).agg(
        _sum0(C.QTD, "bigint").alias("total_quantidade"),
        _sum0(C.VALOR, "double").alias("total_valor"),
        F.count_distinct(F.when(C.known(C.UF), F.col(C.UF))).alias("num_ufs"),
        F.count_distinct(F.col(C.MUNICIPIO)).alias("num_municipios"),
    )


def monthly_series(fact: DataFrame) -> DataFrame:
    """Both totals per month, numbered in ascending month text order.
    Months without rows are not filled."""
    per_month = fact.groupBy(C.PERIODO).agg(
        _sum0(C.QTD, "bigint").alias("total_qtd"),
        _sum0(C.VALOR, "double").alias("total_valor"),
    )
    # One row per month: the window sorts the small aggregated result only.
    return per_month.select(
        C.PERIODO,
        F.row_number().over(Window.orderBy(C.PERIODO)).alias("ord"),
        "total_qtd",
        "total_valor",
    ).orderBy("ord")


def region_share(fact: DataFrame) -> DataFrame:
    """Known regions' totals with their percentage of all known regions."""
    per_region = (
        fact.where(C.known(C.REGIAO))
        .groupBy(C.REGIAO)
        .agg(
            _sum0(C.QTD, "bigint").alias("total_qtd"),
            _sum0(C.VALOR, "double").alias("total_valor"),
        )
    )
    everything = Window.partitionBy()
    order = [F.col("total_qtd").desc(), F.col(C.REGIAO).asc()]

    def pct(c: str) -> Column:
        total = F.sum(c).over(everything)
        return F.when(total != 0, F.lit(100.0) * F.col(c) / total)

    return per_region.select(
        C.REGIAO,
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "total_qtd",
        "total_valor",
        pct("total_qtd").cast("double").alias("pct_qtd"),
        pct("total_valor").cast("double").alias("pct_valor"),
    ).orderBy("rank")


def _positive(fact: DataFrame, m: str) -> DataFrame:
    m = C.measure(m)
    return fact.where(F.col(m) > 0)


def region_stats(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """Per known region over rows with m > 0: n, total, mean, min, max."""
    v = F.col(C.measure(m)).cast("double")
    per_region = (
        _positive(fact, m)
        .where(C.known(C.REGIAO))
        .groupBy(C.REGIAO)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(v).alias("total"),
            F.min(v).alias("min_valor"),
            F.max(v).alias("max_valor"),
        )
    )
    order = [F.col("total").desc(), F.col(C.REGIAO).asc()]
    return per_region.select(
        C.REGIAO,
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "n",
        "total",
        _mean2(F.col("total"), F.col("n")).alias("mean"),
        "min_valor",
        "max_valor",
    ).orderBy("rank")


def monthly_stats(fact: DataFrame, m: str = C.QTD) -> DataFrame:
    """Per month over rows with m > 0: total, active municipalities, mean."""
    v = F.col(C.measure(m)).cast("double")
    return (
        _positive(fact, m)
        .groupBy(C.PERIODO)
        .agg(
            F.sum(v).alias("total"),
            F.count_distinct(F.col(C.MUNICIPIO)).alias("municipios_ativos"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select(
            C.PERIODO,
            "total",
            "municipios_ativos",
            _mean2(F.col("total"), F.col("_n")).alias("mean"),
        )
        .orderBy(C.PERIODO)
    )


def geo_hierarchy(fact: DataFrame) -> DataFrame:
    """Treemap table: positive count per known (regiao, uf) plus one subtotal
    row per region.  The rollup runs over the per-state aggregate, so the
    fact rows are aggregated once, with no row expansion."""
    per_state = (
        fact.where((F.col(C.QTD) > 0) & C.known(C.REGIAO) & C.known(C.UF))
        .groupBy(C.REGIAO, C.UF)
        .agg(F.sum(C.QTD).alias("total_qtd"))
    )
    rolled = per_state.rollup(C.REGIAO, C.UF).agg(
        F.sum("total_qtd").cast("bigint").alias("total_qtd"),
        F.grouping_id().alias("_g"),
    )
    return rolled.where(F.col("_g") < 3).select(
        F.when(F.col("_g") == 0, F.lit("uf")).otherwise(F.lit("regiao")).alias("level"),
        C.REGIAO,
        C.UF,
        "total_qtd",
    )


def qty_vs_amount(fact: DataFrame) -> DataFrame:
    """Scatter table: per known (uf, regiao), both sums over rows where both
    measures are positive."""
    return (
        fact.where((F.col(C.QTD) > 0) & (F.col(C.VALOR) > 0) & C.known(C.UF))
        .groupBy(C.UF, C.REGIAO)
        .agg(
            F.sum(C.QTD).cast("bigint").alias("total_qtd"),
            F.sum(F.col(C.VALOR).cast("double")).alias("total_valor"),
        )
    )


def region_series(fact: DataFrame) -> DataFrame:
    """Stacked area table: positive count per (periodo, known regiao)."""
    return (
        fact.where((F.col(C.QTD) > 0) & C.known(C.REGIAO))
        .groupBy(C.PERIODO, C.REGIAO)
        .agg(F.sum(C.QTD).cast("bigint").alias("total_qtd"))
        .orderBy(C.PERIODO, C.REGIAO)
    )


def region_series_totals(fact: DataFrame) -> DataFrame:
    """Both totals per (periodo, known regiao) over all rows."""
    return (
        fact.where(C.known(C.REGIAO))
        .groupBy(C.PERIODO, C.REGIAO)
        .agg(
            _sum0(C.QTD, "bigint").alias("total_qtd"),
            _sum0(C.VALOR, "double").alias("total_valor"),
        )
        .orderBy(C.PERIODO, C.REGIAO)
    )


def top_by_top(fact: DataFrame, n_states: int = 10, n_subgroups: int = 10) -> DataFrame:
    """Approved count per (uf, subgroup) within the leading states and the
    leading subgroups (both ranked by positive count, ties by name).

    The fact rows are read and aggregated once per (uf, subgroup); both
    rankings are windows over that small result.
    """
    positive = F.sum(F.when(F.col(C.QTD) > 0, F.col(C.QTD)))
    pairs = fact.groupBy(C.UF, C.SUBGRUPO).agg(_sum0(C.QTD, "bigint").alias("total"), positive.alias("_pos"))
    pairs = pairs.withColumns({
        "_state": F.when(C.known(C.UF), F.sum("_pos").over(Window.partitionBy(C.UF))),
        "_subgroup": F.sum("_pos").over(Window.partitionBy(C.SUBGRUPO)),
    })
    place = {"_uf_rank": ("_state", C.UF), "_sub_rank": ("_subgroup", C.SUBGRUPO)}
    ranked = pairs.withColumns({
        name: F.dense_rank().over(Window.orderBy(F.desc_nulls_last(total), key)) for name, (total, key) in place.items()
    })
    leading = (F.col("_uf_rank") <= n_states) & (F.col("_sub_rank") <= n_subgroups)
    return ranked.where(leading & F.col("_state").isNotNull() & F.col("_subgroup").isNotNull()).select(C.UF, C.SUBGRUPO, "total")


def heatmap_matrix(cells: DataFrame) -> DataFrame:
    """States x subgroups matrix of :func:`top_by_top` totals in long form:
    every state and every subgroup of the input, 0 where a pair is absent.

    The input has at most n_states x n_subgroups rows.  Each state's cells
    are gathered into one map (at most n_subgroups entries) and expanded over
    the sorted list of subgroups present in the input.
    """
    subgroups = F.array_sort(F.collect_set(C.SUBGRUPO).over(Window.partitionBy()))
    per_uf = cells.withColumn("_subgroups", subgroups).groupBy(C.UF).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(C.SUBGRUPO), F.col("total")))).alias("_cells"),
        F.first("_subgroups").alias("_subgroups"),
    )
    long = per_uf.select(C.UF, F.posexplode("_subgroups").alias("_pos", C.SUBGRUPO), "_cells")
    return long.select(
        C.UF,
        C.SUBGRUPO,
        F.dense_rank().over(Window.orderBy(C.UF)).cast("int").alias("uf_ord"),
        (F.col("_pos") + 1).cast("int").alias("sub_ord"),
        F.coalesce(F.try_element_at(F.col("_cells"), F.col(C.SUBGRUPO)), F.lit(0)).cast("bigint").alias("total"),
    )


def headline_totals(fact: DataFrame) -> DataFrame:
    """Total amount in billions (2 decimals) and count in millions (1 decimal)."""
    return fact.agg(
        F.round(_sum0(C.VALOR, "double") / F.lit(1e9), 2).alias("valor_bilhoes"),
        F.round(_sum0(C.QTD, "bigint").cast("double") / F.lit(1e6), 1).alias("qtd_milhoes"),
    )


def top_municipalities(fact: DataFrame, n: int = 20) -> DataFrame:
    """The n (municipio, uf) groups with the largest positive count, labelled
    'Name (UF)'.  Namesakes in different states stay apart."""
    per_mun = (
        fact.where(F.col(C.QTD) > 0)
        .groupBy(C.MUNICIPIO, C.UF)
        .agg(F.sum(C.QTD).cast("bigint").alias("total_qtd"))
    )
    order = [F.col("total_qtd").desc(), F.col(C.MUNICIPIO).asc(), F.col(C.UF).asc_nulls_first()]
    return ranked(per_mun, order, n).select(
        "rank",
        C.MUNICIPIO,
        C.UF,
        F.concat(F.col(C.MUNICIPIO), F.lit(" ("), F.coalesce(F.col(C.UF), F.lit("")), F.lit(")")).alias("label"),
        "total_qtd",
    )


def top_states(fact: DataFrame, m: str = C.QTD, n: int = 10) -> DataFrame:
    """Leading known (uf, regiao) by total of m over rows with m > 0."""
    v = F.col(C.measure(m)).cast("double")
    per_state = (
        _positive(fact, m)
        .where(C.known(C.UF))
        .groupBy(C.UF, C.REGIAO)
        .agg(
            F.count(F.lit(1)).alias("n_registros"),
            F.sum(v).alias("total"),
            F.count_distinct(F.col(C.MUNICIPIO)).alias("municipios"),
        )
    )
    order = [F.col("total").desc(), F.col(C.UF).asc(), F.col(C.REGIAO).asc_nulls_first()]
    return ranked(per_state, order, n).select(
        "rank",
        C.UF,
        C.REGIAO,
        "n_registros",
        "total",
        _mean2(F.col("total"), F.col("n_registros")).alias("mean"),
        "municipios",
    )


def top_states_totals(fact: DataFrame, n: int = 10) -> DataFrame:
    """Leading known (uf, regiao) by total count over all rows."""
    per_state = (
        fact.where(C.known(C.UF))
        .groupBy(C.UF, C.REGIAO)
        .agg(
            _sum0(C.QTD, "bigint").alias("total_qtd"),
            _sum0(C.VALOR, "double").alias("total_valor"),
        )
    )
    order = [F.col("total_qtd").desc(), F.col(C.UF).asc(), F.col(C.REGIAO).asc_nulls_first()]
    return ranked(per_state, order, n).select("rank", C.UF, C.REGIAO, "total_qtd", "total_valor")


def top_subgroup_stats(fact: DataFrame, m: str = C.QTD, n: int = 15) -> DataFrame:
    """Leading subgroups (exact stored text) by total of m over rows with m > 0."""
    v = F.col(C.measure(m)).cast("double")
    per_sub = (
        _positive(fact, m)
        .groupBy(C.SUBGRUPO)
        .agg(F.count(F.lit(1)).alias("n_registros"), F.sum(v).alias("total"))
    )
    order = [F.col("total").desc(), F.col(C.SUBGRUPO).asc()]
    return ranked(per_sub, order, n).select(
        "rank",
        C.SUBGRUPO,
        "n_registros",
        "total",
        _mean2(F.col("total"), F.col("n_registros")).alias("mean"),
    )


def top_subgroups(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n subgroups with the largest positive count, with the amount of
    those same rows and the name cut to 40 characters."""
    per_sub = (
        fact.where(F.col(C.QTD) > 0)
        .groupBy(C.SUBGRUPO)
        .agg(
            F.sum(C.QTD).cast("bigint").alias("total_qtd"),
            _sum0(C.VALOR, "double").alias("total_valor"),
        )
    )
    order = [F.col("total_qtd").desc(), F.col(C.SUBGRUPO).asc()]
    return ranked(per_sub, order, n).select(
        "rank",
        C.SUBGRUPO,
        F.substring(F.col(C.SUBGRUPO), 1, 40).alias("nome_curto"),
        "total_qtd",
        "total_valor",
    )
