"""Revisions and subtotals of reports, worked out by hand on made-up reports."""

import datetime
from decimal import Decimal

import pytest

from painel.operators import audit
from painel.sources.tables import read_geography

COUNTS = "sia_quantidade_aprovada_Jan-2024.csv"
TAIL = "Fonte: dados inventados para o teste, sem qualquer valor real nem origem\n"


def landed(spark, rows):
    rows = [(f, datetime.datetime(2024, 3, day), status, bytearray((text + TAIL).encode())) for f, day, status, text in rows]
    return spark.createDataFrame(rows, "file string, fetched_at timestamp_ntz, http_status int, content binary")


FIRST = '"Município";"0101 A";"0202 B";"Total"\n"..22 Piauí";3;4;7\n"220001 Bom Lugar";1;2;3\n"220002 Vila Alta";2;2;4\n"Sem registro";5;6\n'
# Columns swapped, Vila Alta gone, a new town, one changed cell, and a repeated row whose second values don't count.
SECOND = '"Município";"0202 B";"0101 A"\n"220003 Nova";0;1\n"Sem registro";6;5\n"220001 Bom Lugar";2;9\n"220001 Bom Lugar";7;7\n'


def test_revisions(spark):
    reports = landed(spark, [(COUNTS, 1, None, FIRST), (COUNTS, 1, None, FIRST), (COUNTS, 2, 500, FIRST + "EConvertError"), (COUNTS, 3, 200, SECOND),
                             (COUNTS, 4, None, SECOND), ("sia_valor_aprovado_Jan-2024.csv", 1, None, FIRST)])
    found = audit.report_revisions(reports).collect()
    assert {(r["entidade"], r["subgrupo_procedimento"]): (r["old_value"], r["new_value"]) for r in found} == {
        ("220001", "0101 A"): (1, 9), ("220002", "0101 A"): (2, None), ("220002", "0202 B"): (2, None),
        ("220003", "0101 A"): (None, 1), ("220003", "0202 B"): (None, 0)}
    assert {(r["file"], r["version"], r["fetched_at"].day, r["measure"], r["periodo"]) for r in found} == {
        (COUNTS, 2, 3, "quantidade_aprovada", "2024-01")}
    assert len(found) == 5


def test_versions_that_landed_together_go_by_their_bytes(spark):
    higher, lower = FIRST.replace("Bom Lugar\";1", "Bom Lugar\";8"), FIRST
    found = audit.report_revisions(landed(spark, [(COUNTS, 1, None, higher), (COUNTS, 1, None, lower)])).collect()
    assert [(r["version"], r["old_value"], r["new_value"]) for r in found] == [(2, 1, 8)]
    assert audit.report_revisions(landed(spark, [(COUNTS, 1, None, lower)])).count() == 0


def test_subtotals(spark, data_root):
    # The state's first subtotal is 1 too high; 18 is no state, and no row belongs to region 3.
    text = ('"Município";"0101 A";"0202 B";"Total"\n"2 Região Nordeste";3;4;7\n"..22 Piauí";4;4;8\n"....220001 Bom Lugar";1;2;3\n"....220002 Vila Alta";2;2;4\n'
            '"....180001 Sem Estado";0,5;1;1,5\n"3 Região Sudeste";-;1;1\n"Sem registro";5;6\n"Total";8,5;11\n')
    reports = landed(spark, [(COUNTS, 1, None, text), (COUNTS, 1, None, text), (COUNTS, 1, 500, text)])
    found = audit.reconcile_reports(reports, read_geography(spark, f"{data_root}/sf0.001"))
    rows = sorted((r["line"], r["col"], r["level"], r["codigo"], r["reported"], r["detail"], r["difference"]) for r in found.collect())
    half = Decimal("0.5")
    assert rows == [
        (2, 1, "region", "2", 3, 3, 0), (2, 2, "region", "2", 4, 4, 0), (3, 1, "state", "22", 4, 3, 1), (3, 2, "state", "22", 4, 4, 0),
        (7, 1, "region", "3", 0, 0, 0), (7, 2, "region", "3", 1, 0, 1), (9, 1, "total", None, 8 + half, 8 + half, 0), (9, 2, "total", None, 11, 11, 0)]


@pytest.mark.parametrize("check", ["report_revisions", "reconcile_reports"])
def test_lines_stay_where_they_are_while_versions_are_chosen(spark, data_root, check):
    more = [read_geography(spark, f"{data_root}/sf0.001")] if check == "reconcile_reports" else []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many reports
    try:
        found = getattr(audit, check)(landed(spark, [(COUNTS, 1, None, FIRST), (COUNTS, 2, None, SECOND)]), *more)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    chosen = [line for line in plan.split("\n") if "Join [file#" in line and "_digest#" in line and "LeftSemi" in line]
    assert "BroadcastHashJoin" in chosen[0]
