"""Plan shape (no Python evaluation, pushdown, pruning, broadcasts) and a
render-then-ingest round trip."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from painel import columns as C
from painel import jobs
from painel.operators import filters, ingest
from painel.sources.tables import read_fact, read_geography, read_reports

FACT_QUERIES = [
    "kpis", "by_state_month", "by_region_month", "monthly_series", "region_share", "region_stats",
    "monthly_stats", "geo_hierarchy", "qty_vs_amount", "region_series", "top_by_top", "top_municipalities",
    "top_states", "top_subgroups", "facet_values", "merge_measures", "dedup_keep_first", "enrich_geography",
    "box_summary", "summary_table",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_filters_reach_the_scan_and_columns_are_pruned(spark, data_root):
    fact = read_fact(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(filters.filter_multi(fact, ufs=["SP"], periodos=["2024-01"]).select(C.QTD))
    scan = [line for line in text.split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(uf), IsNotNull(periodo), EqualTo(uf,SP), EqualTo(periodo,2024-01)]" in scan
    assert "ReadSchema: struct<uf:string,periodo:string,quantidade_aprovada:bigint>" in scan


def test_merge_of_a_hot_key_aggregates_before_the_shuffle(spark):
    rows = [(i, "Hot", "3500001", "SP", "Sudeste", "S", "2024-01", i % 3, float(i % 2), None) for i in range(300)]
    rows += [(1000 + i, f"M{i}", f"36{i:05d}", "SP", "Sudeste", "S", "2024-01", 1, 1.0, None) for i in range(600)]
    df = spark.createDataFrame(
        rows,
        "id bigint, municipio string, codigo_municipio string, uf string, regiao string, "
        "subgrupo_procedimento string, periodo string, quantidade_aprovada bigint, valor_aprovado double, "
        "data_extracao timestamp_ntz",
    ).repartition(6)
    from painel.operators.consolidate import merge_measures

    merged = merge_measures(df)
    text = plan_text(merged)
    assert text.index("partial_min_by") > text.index("Exchange hashpartitioning")
    hot = merged.where(F.col(C.MUNICIPIO) == "Hot").collect()
    assert [(r[C.ID], r[C.QTD], r[C.VALOR]) for r in hot] == [(0, 1, 1.0)]
    assert merged.count() == 601


def test_first_rows_are_found_without_a_broadcast(spark, data_root):
    text = plan_text(jobs.dedup_keep_first(spark, os.path.join(data_root, "sf0.001")))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_merge_carries_no_key_column_twice(spark, data_root):
    merged = jobs.merge_measures(spark, os.path.join(data_root, "sf0.001"))
    grouping = merged._jdf.queryExecution().analyzed().toString().split("Aggregate [")[1]
    first = grouping.split(" AS _first#")[0].split("struct(")[-1]
    assert C.MUNICIPIO in first and C.SUBGRUPO not in first and C.PERIODO not in first


def test_report_cells_are_merged_where_their_lines_were_sent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    reports = read_reports(spark, folder)
    text = plan_text(ingest.ingest_reports(reports, read_geography(spark, folder), ingest.load_time(reports)).fact)
    # The plan reads from the last step to the first.
    assert text.index("Generate explode") < text.index("Exchange hashpartitioning")


def render(rows, measure, subgroups, html=False):
    """A crosstab report of (code, name, state prefix) x subgroup cells in the
    portal's layout, with region and state subtotal rows, a Total row and
    column and a footer; absent cells are written as '-'."""

    def fmt(x):
        if x is None:
            return "-"
        if measure == C.QTD:
            return f"{x:,}".replace(",", ".")
        whole, cents = f"{x:,.2f}".split(".")
        return whole.replace(",", ".") + "," + cents

    lines = ["Relatório inventado para teste", '"Município";' + ";".join(f'"{s}"' for s in subgroups) + ';"Total"',
             '"3 Região Sudeste";1;1;1;3', '"..35 São Paulo";1;1;1;3']
    for code, name, cells in rows:
        label = f"....{code} {name}" if code else name
        if html:
            label = label.replace("ã", "&atilde;").replace("ç", "&ccedil;")
        values = [fmt(cells.get(s)) for s in subgroups]
        lines.append(f'"{label}";' + ";".join(values) + ";0")
    lines += ['"Total";1;2;3;6', "", "Fonte: dados inventados para teste", "Notas:"]
    body = "\n".join(lines)
    if html:
        return f'<html><body><pre class="tab">\n{body}\n</pre></body></html>'
    return body


def test_rendered_reports_ingest_back_to_the_same_cells(spark, data_root):
    rnd = random.Random(3)
    subgroups = ["0101 Prevenção", "0202 Exames", "0301 Consultas"]
    munis = [("3500001", "São Bento"), ("3500002", "Conceição"), ("4300001", "São Bento"), (None, "Ignorado/exterior")]
    cells = {}
    for code, name in munis:
        for s in subgroups:
            if rnd.random() < 0.8:
                cells[(code, name, s)] = (rnd.randint(0, 5000), round(rnd.uniform(0, 99999), 2))
    t0 = datetime.datetime(2025, 2, 1)
    reports = []
    for measure, idx, html in ((C.QTD, 0, False), (C.VALOR, 1, True)):
        rows = [(code, name, {s: cells[(code, name, s)][idx] for s in subgroups if (code, name, s) in cells})
                for code, name in munis]
        name = f"amb_{measure}_Jan-2025_lote0000.{'html' if html else 'csv'}"
        reports.append((name, t0, None, bytearray(render(rows, measure, subgroups, html).encode("utf-8"))))
    df = spark.createDataFrame(reports, "file string, fetched_at timestamp_ntz, http_status int, content binary")
    geo = read_geography(spark, os.path.join(data_root, "sf0.001"))
    got = {
        (r[C.CODIGO], r[C.MUNICIPIO], r[C.SUBGRUPO]): (r[C.QTD], float(r[C.VALOR]), r[C.UF])
        for r in ingest.ingest_reports(df, geo, t0).fact.collect()
    }
    expected = {}
    for code, name in munis:
        for s in subgroups:
            q, v = cells.get((code, name, s), (0, 0.0))
            uf = {"35": "SP", "43": "RS"}.get((code or "")[:2])
            expected[(code, name, s)] = (q, v, uf)
    assert got == expected


def stored_halves(spark):
    """Stored rows made up for these tests: keys repeat, and some codes are missing."""
    n, none = F.col("id"), F.lit(None)
    code = F.when(n % 5 == 0, "").when(n % 5 > 1, (n % 7 + 3500000).cast("string"))
    return spark.range(600).repartition(3).select(
        n.alias(C.ID), F.concat(F.lit("M"), (n % 7).cast("string")).alias(C.MUNICIPIO), code.alias(C.CODIGO), F.lit("SP").alias(C.UF),
        F.lit("Sudeste").alias(C.REGIAO), F.concat(F.lit("S"), (n % 3).cast("string")).alias(C.SUBGRUPO),
        F.concat(F.lit("2024-0"), (n % 4 + 1).cast("string")).alias(C.PERIODO), (n % 3 - 1).alias(C.QTD),
        (n % 11 / 2.0).alias(C.VALOR), none.cast("timestamp_ntz").alias(C.DATA))


def sorts_before_shuffle(df) -> int:
    # The plan reads from the last step to the first.
    return plan_text(df).split("Exchange hashpartitioning")[-1].count("Sort ")


def merge_by_code(fact):
    from painel.operators.consolidate import merge_stored

    return merge_stored(fact)


def merge_by_name(fact):
    from painel.operators.consolidate import merge_stored

    return merge_stored(fact, key="name")


def variation(fact):
    from painel.operators.pages import monthly_variation

    return monthly_variation(fact)


@pytest.mark.parametrize("merge, shuffles", [(merge_by_code, 1), (merge_by_name, 1), (variation, 1)])
def test_stored_rows_are_sorted_only_where_they_are_merged(spark, merge, shuffles):
    merged = merge(stored_halves(spark))
    assert plan_text(merged).count("Exchange hashpartitioning") == shuffles
    assert sorts_before_shuffle(merged) == 0


def test_stored_merge_equals_the_general_one(spark):
    from painel.operators.consolidate import merge_measures, merge_stored

    fact = stored_halves(spark)
    for key in ("code", "name"):
        stored, general = merge_stored(fact, key=key), merge_measures(fact, key=key)
        assert stored.columns == general.columns
        assert stored.exceptAll(general).count() == general.exceptAll(stored).count() == 0


def test_more_cells_are_merged_in_more_groups(spark):
    # A month of 2,000 municipalities, made up for this test.
    lines = spark.range(2000).select(
        F.lit("2024-01").alias(C.PERIODO), F.array(F.lit("Município"), F.lit("S")).alias("header"),
        F.array(F.concat((F.col("id") + 350000).cast("string"), F.lit(" M")), F.lit("1")).alias("cells"))
    groups = [ingest.deal_lines(lines, n).select(ingest.GROUP).distinct().count() for n in (1, 100_000_000)]
    assert groups == [32, 100]
