"""Report parsing: numbers, labels, file names, triage, HTML and framing."""

import datetime
import os

from pyspark.sql import functions as F

from painel import columns as C
from painel.functions.text import decode_entities, split_cells
from painel.operators import ingest
from painel.sources.tables import read_geography

T0 = datetime.datetime(2024, 3, 1, 12, 0, 0)

# Two made-up reports of one month: a ';' text export and an HTML page with
# a <pre> block, with a different column order.
COUNT_REPORT = (
    "Relatório mensal por município\n"
    '"Município";"0101 Prevenção";"0202 Exames";"Total"\n'
    '"2 Região Nordeste";1.210;5;1.215\n'
    '"..22 Piauí";1.210;5;1.215\n'
    '"....220001 Bom Lugar";1.200;-;1.200\n'
    '"....220002 Vila Alta";10;5;15\n'
    '"....430001 Bom Lugar";7;3;10\n'
    '"Sem registro";2\n'
    '"Total";1.219;8;1.227\n'
    "Fonte: dados inventados\n"
    '"999999 Depois do rodapé";1;1;2\n'
)
AMOUNT_REPORT = (
    '<html><body><PRE class="r">\n'
    '"Munic&iacute;pio";"0202 Exames";"0101 Preven&ccedil;&atilde;o";"Total"\n'
    '"220001 Bom&nbsp;Lugar";...;2.400,50;2.400,50\n'
    '"220002 <b>Vila Alta</b>";12,25;20,00;32,25\n'
    '"430001 Bom Lugar";9,00;14,00;23,00\n'
    '"Total";21,25;2.434,50;2.455,75\n'
    "</PRE></body></html>"
)


def reports_df(spark, rows):
    return spark.createDataFrame(
        [(f, t, s, bytearray(b)) for f, t, s, b in rows],
        "file string, fetched_at timestamp_ntz, http_status int, content binary",
    )


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_route_truncates_counts_and_rounds_amounts(spark):
    df = spark.createDataFrame(
        [("quantidade_aprovada", "3.9"), ("quantidade_aprovada", "-3.9"), ("valor_aprovado", "2.005")],
        "measure string, v string",
    ).withColumn("value", F.col("v").cast("decimal(38,6)"))
    out = ingest.route_measures(df, T0).select(C.QTD, C.VALOR).collect()
    assert [(r[0], float(r[1])) for r in out] == [(3, 0.0), (-3, 0.0), (0, 2.01)]


def test_classify_labels(spark):
    labels = ["....3500001 Cidade", "990001 Outra", "3 Região Sudeste", "..35 São Paulo", "35001 Micro",
              "TOTAL", "-", "Sem registro"]
    df = spark.createDataFrame([([x, "1"],) for x in labels], "cells array<string>")
    level, code, name = ingest.classify(F.col("cells"))
    got = [tuple(r) for r in df.select(level, code, name).collect()]
    assert got == [
        ("municipality", "3500001", "Cidade"), ("municipality", "990001", "Outra"), ("region", None, None),
        ("state", None, None), ("subtotal", None, None), ("total", None, None), ("blank", None, None),
        ("uncoded", None, "Sem registro"),
    ]


def test_entities_and_quoted_split(spark):
    df = one_column(spark, ["&amp;lt;", "A&ccedil;&atilde;o", "&#231;&#128512;", "x&nbsp;y&quot;", "&bogus;"])
    assert [r[0] for r in df.select(decode_entities(F.col("s"))).collect()] == [
        "&lt;", "Ação", "ç😀", 'x y"', "&bogus;"
    ]
    lines = one_column(spark, ['"a;b";c', ' "x" ; y ;', "plain;cells"])
    assert [r[0] for r in lines.select(split_cells(F.col("s"))).collect()] == [
        ["a;b", "c"], ["x", "y", ""], ["plain", "cells"]
    ]


def test_text_after_a_numeric_entity_has_no_fixed_limit(spark):
    # A text beyond such a limit wouldn't fit into a test, so the expression is looked at.
    assert str(1 << 30) not in str(decode_entities(F.col("s")))


def test_triage(spark):
    body = "Município;" + "x" * 200
    rows = [
        ("a.csv", T0, 500, body.encode()),
        ("b.csv", T0, None, ("Tabela de conversao nao encontrada " + body).encode()),
        ("c.csv", T0, 200, ("VEJA A " + body).encode()),
        ("d.csv", T0, None, b"short"),
        ("e.csv", T0, None, ("y" * 300).encode()),
        ("f.csv", T0, None, body.encode()),
    ]
    scanned = ingest.scan_reports(reports_df(spark, rows))
    got = dict((r[0], r[1]) for r in ingest.triage_reports(scanned).select("file", "status").collect())
    assert got == {"a.csv": "http_error", "b.csv": "server_error", "c.csv": "truncated", "d.csv": "too_short",
                   "e.csv": "no_marker", "f.csv": "ok"}


def test_latin1_and_invalid_utf8(spark):
    rows = [("x.csv", T0, None, "Munic\xedpio".encode("latin-1"))]
    df = reports_df(spark, rows)
    assert ingest.scan_reports(df).first()["text"] == "Munic�pio"
    assert ingest.scan_reports(df, encoding="iso-8859-1").first()["text"] == "Município"


def test_two_reports_merge_to_one_row_per_key(spark, data_root):
    geo = read_geography(spark, os.path.join(data_root, "sf0.001"))
    rows = [
        ("sia_quantidade_aprovada_Jan-2024.csv", T0, None, COUNT_REPORT.encode("utf-8")),
        ("sia_valor_aprovado_Jan_2024.html", T0, 200, AMOUNT_REPORT.encode("utf-8")),
    ]
    result = ingest.ingest_reports(reports_df(spark, rows), geo, T0)
    got = [
        (r[C.CODIGO], r[C.MUNICIPIO], r[C.UF], r[C.SUBGRUPO], r[C.QTD], float(r[C.VALOR]))
        for r in result.fact.collect()
    ]
    assert sorted(got, key=str) == sorted([
        ("220001", "Bom Lugar", "PI", "0101 Prevenção", 1200, 2400.50),
        ("220001", "Bom Lugar", "PI", "0202 Exames", 0, 0.0),
        ("220002", "Vila Alta", "PI", "0101 Prevenção", 10, 20.0),
        ("220002", "Vila Alta", "PI", "0202 Exames", 5, 12.25),
        ("430001", "Bom Lugar", "RS", "0101 Prevenção", 7, 14.0),
        ("430001", "Bom Lugar", "RS", "0202 Exames", 3, 9.0),
        (None, "Sem registro", None, "0101 Prevenção", 2, 0.0),
    ], key=str)
    ledger = {r[0]: r[3] for r in result.ledger.collect()}
    assert ledger == {"sia_quantidade_aprovada_Jan-2024.csv": 7, "sia_valor_aprovado_Jan_2024.html": 6}
    assert result.rejects.count() == 0
    # Keyed on the name, namesakes in different states collapse together.
    from painel.operators.consolidate import merge_measures

    by_name = merge_measures(result.cells, order=ingest.load_order(), key="name")
    totals = by_name.agg(F.count("*"), F.sum(C.QTD), F.sum(C.VALOR)).first()
    assert (totals[0], totals[1], float(totals[2])) == (5, 1220, 2441.75)


def test_rejects_and_superseded_versions(spark, data_root):
    geo = read_geography(spark, os.path.join(data_root, "sf0.001"))
    later = T0 + datetime.timedelta(days=1)
    rows = [
        ("sia_quantidade_aprovada_Jan-2024.csv", T0, None, COUNT_REPORT.encode()),
        ("sia_quantidade_aprovada_Jan-2024.csv", later, None, COUNT_REPORT.replace("1.200;-", "1.300;-").encode()),
        ("sia_quantidade_aprovada_Jan-2024.csv", later, None, COUNT_REPORT.replace("1.200;-", "1.300;-").encode()),
        ("sia_quantidade_aprovada_Foo-2024.csv", T0, None, COUNT_REPORT.encode()),
        ("sia_Jan-2024.csv", T0, None, COUNT_REPORT.encode()),
        ("sia_valor_Jan-2024.html", T0, None, b"<html><body>Munic\xc3\xadpio" + b"x" * 200 + b"</body></html>"),
        ("sia_valor_Fev-2024.csv", T0, None, ("Município;" + "-" * 150).encode()),
    ]
    result = ingest.ingest_reports(reports_df(spark, rows), geo, T0)
    reasons = {(r[0], r[1]): r[2] for r in result.rejects.collect()}
    assert reasons == {
        ("sia_quantidade_aprovada_Jan-2024.csv", T0): "superseded",
        ("sia_quantidade_aprovada_Foo-2024.csv", T0): "no_period",
        ("sia_Jan-2024.csv", T0): "no_measure",
        ("sia_valor_Jan-2024.html", T0): "no_table",
        ("sia_valor_Fev-2024.csv", T0): "no_rows",
    }
    ledger = result.ledger.collect()
    assert [(r[0], r[3]) for r in ledger] == [("sia_quantidade_aprovada_Jan-2024.csv", 7)]
    top = result.fact.where(F.col(C.CODIGO) == "220001").where(F.col(C.SUBGRUPO) == "0101 Prevenção").first()
    assert top[C.QTD] == 1300


def test_repeated_reports_are_parsed_once(spark):
    row = ("sia_quantidade_aprovada_Jan-2024.csv", T0, None, COUNT_REPORT.encode())
    schema = "file string, fetched_at timestamp_ntz, http_status int, content binary"
    once, twice = (ingest.parse_reports(spark.createDataFrame([row] * n, schema)) for n in (1, 2))
    assert once[1].count() == twice[1].count() > 0
    assert once[0].collect() == twice[0].collect()


def test_routed_cells_keep_every_version(spark, scratch_dir):
    from painel import jobs

    file = "sia_quantidade_aprovada_Jan-2024.csv"
    rows = [(file, T0 + datetime.timedelta(days=d), None, COUNT_REPORT.encode()) for d in (0, 1, 1)]
    rows.append(("notes.csv", T0, None, COUNT_REPORT.encode()))
    schema = "file string, fetched_at timestamp_ntz, http_status int, content binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/relatorios.parquet")
    routed = jobs.route_measures(spark, scratch_dir)
    counts = {(r[0], r[1]): r[2] for r in routed.groupBy("file", "fetched_at").count().collect()}
    assert set(counts) == {(file, T0), (file, T0 + datetime.timedelta(days=1))} and len(set(counts.values())) == 1


def crosstab(spark):
    # A report made up for these tests.
    text = "\n".join(['"Município";"A; x";B;Total', "350010 Um;1;2;3", '350020 "Dois";;-;0', "35 São Paulo;1;2;3", "Total;1;2;3", "x" * 100])
    payloads = spark.createDataFrame([("f", text)], "file string, payload string")
    return ingest.frame_lines(payloads, keep=["file"])


def test_cells_are_split_once_and_not_again_for_filters(spark):
    cells = ingest.normalize_numbers(ingest.unpivot_rows(crosstab(spark), ["file", "line"]))
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not [line for line in filters if "lambda" in line]
    assert [(r["line"], r["col"], r[C.SUBGRUPO], r["raw_value"]) for r in cells.orderBy("line", "col").collect()] == [
        (2, 1, "A; x", "1"), (2, 2, "B", "2"), (3, 1, "A; x", ""), (3, 2, "B", "-")]


def test_dealt_lines_travel_as_text_and_without_subtotals(spark):
    framed = crosstab(spark).withColumn(C.PERIODO, F.lit("2024-01"))
    dealt = ingest.deal_lines(framed, 4)
    loaded = framed.where(F.col("line").isin(2, 3))
    assert sorted(map(tuple, dealt.select(framed.columns).collect())) == sorted(map(tuple, loaded.collect()))
    sent = dealt._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "array_join(header" in sent and "array_join(cells" in sent
