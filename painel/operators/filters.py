"""Row filters, facet lists and the browse view of the fact table.

Filters are plain ``where`` predicates, so Catalyst pushes them into the
Parquet scan (and prunes ``periodo`` partitions of a partitioned table).
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Display names of the browse table, in display order.
DISPLAY_NAMES = [
    (C.MUNICIPIO, "Município"),
    (C.CODIGO, "Código IBGE"),
    (C.UF, "UF"),
    (C.REGIAO, "Região"),
    (C.SUBGRUPO, "Subgrupo de Procedimento"),
    (C.PERIODO, "Período"),
    (C.QTD, "Qtd. Aprovada"),
    (C.VALOR, "Valor Aprovado (R$)"),
]

BROWSE_PAGE_SIZES = (25, 50, 100, 500)


def filter_multi(
    fact: DataFrame,
    regioes: Sequence[str] = (),
    ufs: Sequence[str] = (),
    periodos: Sequence[str] = (),
    subgrupos: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose region, state, month and subgroup are each in the
    chosen list; an empty list means no restriction.  Exact text match."""
    out = fact
    for column, chosen in ((C.REGIAO, regioes), (C.UF, ufs), (C.PERIODO, periodos), (C.SUBGRUPO, subgrupos)):
        chosen = list(chosen or ())
        if chosen:
            out = out.where(F.col(column).isin(chosen))
    return out


def filter_single(
    fact: DataFrame,
    regiao: str | None = None,
    uf: str | None = None,
    periodo: str | None = None,
    subgrupo: str | None = None,
) -> DataFrame:
    """Keep rows equal to each chosen value; ``None`` (the 'all' choice)
    means no restriction."""
    out = fact
    for column, chosen in ((C.REGIAO, regiao), (C.UF, uf), (C.PERIODO, periodo), (C.SUBGRUPO, subgrupo)):
        if chosen is not None:
            out = out.where(F.col(column) == F.lit(chosen))
    return out


def ascii_lower(c: Column) -> Column:
    """Map A-Z to a-z and leave every other character as it is."""
    return F.translate(c, _UPPER, _LOWER)


def search_municipality(fact: DataFrame, text: str = "") -> DataFrame:
    """Keep rows whose municipality matches ``'%' + text + '%'`` under SQL
    LIKE rules, ignoring ASCII letter case only.  ``%`` and ``_`` in the text
    are wildcards; a backslash is literal."""
    if not text:
        return fact.where(F.col(C.MUNICIPIO).isNotNull())
    needle = text.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return fact.where(ascii_lower(F.col(C.MUNICIPIO)).like(f"%{needle}%"))


def active_rows(fact: DataFrame, m: str = C.QTD, require: str | None = None) -> DataFrame:
    """Rows with m > 0 (and a known ``require`` column when given), with the
    measure as ``valor`` (double)."""
    m = C.measure(m)
    out = fact.where(F.col(m) > 0)
    if require is not None:
        if require not in (C.UF, C.REGIAO):
            raise ValueError("require must be None, 'uf' or 'regiao'")
        out = out.where(C.known(require))
    return out.select(
        C.ID, C.MUNICIPIO, C.UF, C.REGIAO, C.SUBGRUPO, C.PERIODO, F.col(m).cast("double").alias("valor")
    )


def display_columns(fact: DataFrame) -> DataFrame:
    """The eight business columns under their display names."""
    return fact.select(*[F.col(c).alias(name) for c, name in DISPLAY_NAMES])


def facet_values(fact: DataFrame) -> DataFrame:
    """Sorted distinct values offered by each filter (regions, states, months,
    subgroups).  '' regions and states are left out; 'unknown' months stay.
    Each facet is a single-column distinct (partial on the map side); the
    per-facet numbering sorts only the distinct values."""
    pairs = None
    for facet in (C.REGIAO, C.UF, C.PERIODO, C.SUBGRUPO):
        values = fact.select(F.col(facet).alias("value")).where(F.col("value").isNotNull())
        if facet in (C.REGIAO, C.UF):
            values = values.where(F.col("value") != "")
        values = values.distinct().select(F.lit(facet).alias("facet"), "value")
        pairs = values if pairs is None else pairs.unionByName(values)
    return pairs.select(
        "facet", "value", F.row_number().over(Window.partitionBy("facet").orderBy("value")).alias("ord")
    )


def cascading_states(fact: DataFrame, regioes: Sequence[str] = ()) -> DataFrame:
    """Known states among rows of the chosen regions (all when empty), sorted."""
    rows = filter_multi(fact, regioes=regioes).where(C.known(C.UF))
    states = rows.select(C.UF).distinct()
    return states.select(C.UF, F.row_number().over(Window.orderBy(C.UF)).alias("ord"))


def page_count(fact: DataFrame, page_size: int = 50) -> DataFrame:
    """Matching rows and pages: max(1, ceil(rows / page_size))."""
    if page_size <= 0:
        raise ValueError("page_size must be positive")
    n = F.count(F.lit(1))
    return fact.agg(
        n.alias("total_registros"),
        F.greatest(F.lit(1), F.ceil(n / F.lit(page_size))).cast("bigint").alias("total_paginas"),
    )


BROWSE_ORDER = [C.MUNICIPIO, C.PERIODO, C.SUBGRUPO, C.ID]


def browse_page(fact: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """One 1-based page of the browse view, in (municipio, periodo,
    subgrupo, id) order.  A page costs ``offset + limit`` rows per partition;
    bulk reads should use the CSV export instead."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    order = [F.col(c).asc_nulls_first() for c in BROWSE_ORDER]
    return fact.orderBy(*order).offset((page - 1) * page_size).limit(page_size)


def filtered_kpis(
    fact: DataFrame,
    regioes: Sequence[str] = (),
    ufs: Sequence[str] = (),
    periodos: Sequence[str] = (),
    subgrupos: Sequence[str] = (),
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Home-page indicators for a sidebar selection.  A stored KPI snapshot
    answers only the unfiltered case."""
    from .reports import kpis

    unfiltered = not any([list(regioes or ()), list(ufs or ()), list(periodos or ()), list(subgrupos or ())])
    if unfiltered and snapshot is not None:
        return snapshot
    return kpis(filter_multi(fact, regioes, ufs, periodos, subgrupos))
