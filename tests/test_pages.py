"""Dashboard pages and month-on-month variation, with results worked out by hand."""

import pytest

from painel import columns as C
from painel.operators import filters, pages

SCHEMA = ("id bigint, municipio string, codigo_municipio string, uf string, regiao string, subgrupo_procedimento string, "
          "periodo string, quantidade_aprovada bigint, valor_aprovado double, data_extracao timestamp_ntz")


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (1, "São José", "350001", "SP", "Sudeste", "A  x ", "2024-01", 10, 0.0),
        (2, "São José", "350001", "SP", "Sudeste", "A x", "2024-01", 0, 50.0),
        (3, "São José", "350001", "SP", "Sudeste", "A x", "2024-02", 15, 25.0),
        (4, "São José", "350001", "SP", "Sudeste", "A x", "2024-04", 30, None),
        (5, "São José", "350001", "SP", "Sudeste", "A x", "2025-01", 5, 100.0),
        (6, "SÃO BENTO", "", "", "", "A x", "unknown", 7, 1.0),
        (7, "Conceisão", None, "BA", "Nordeste", "B", "2024-02", None, 4.0),
    ]
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_monthly_variation(fact):
    found = {(r["entidade"], r[C.PERIODO]): tuple(r)[3:] for r in pages.monthly_variation(fact).collect()}
    assert found == {
        ("350001", "2024-01"): (10, 50.0, None, None, None, None),
        ("350001", "2024-02"): (15, 25.0, 50.0, None, -50.0, None),
        ("350001", "2024-04"): (30, 0.0, None, None, None, None),
        ("350001", "2025-01"): (5, 100.0, None, -50.0, None, 100.0),
        ("Conceisão", "2024-02"): (0, 4.0, None, None, None, None),
    }


def test_home_page(fact):
    found = [tuple(r) for r in pages.home_page(fact).orderBy("section", "ord").collect()]
    assert [r[1:] for r in found if r[0] == "kpi"] == [
        (1, "total_registros", 7.0), (2, "total_qtd", 67.0), (3, "total_valor", 180.0), (4, "total_municipios", 3.0),
        (5, "total_ufs", 2.0), (6, "total_periodos", 5.0), (7, "total_subgrupos", 3.0)]
    assert [r[1:] for r in found if r[0] == "periodo"] == [
        (1, "2024-01", 10.0), (2, "2024-02", 15.0), (3, "2024-04", 30.0), (4, "2025-01", 5.0), (5, "unknown", 7.0)]
    assert [r[1:] for r in found if r[0] == "regiao"] == [(1, "Sudeste", 60.0), (2, "Nordeste", 0.0)]
    assert {(r["section"], r["value"]) for r in pages.home_page(fact.where("false")).collect()} == {("kpi", 0.0)}


def test_statistics_page(fact):
    found = {(r["section"], r["ord"], r["statistic"]): (r["label"], r["uf"], r["regiao"], r["value"])
             for r in pages.statistics_page(fact).collect()}
    assert found["summary", 1, "n"] == (None, None, None, 5.0)
    assert found["region", 2, "total"] == ("Nordeste", None, "Nordeste", 4.0)
    assert found["state", 1, "mean"] == ("SP", "SP", "Sudeste", 58.33)
    assert found["subgroup", 2, "n_registros"] == ("B", None, None, 1.0)
    assert found["month", 4, "municipios_ativos"] == ("unknown", None, None, 1.0)


def test_filters_with_a_selection(fact):
    ids = lambda df: sorted(r["id"] for r in df.collect())
    assert ids(filters.search_municipality(fact, "são")) == [1, 2, 3, 4, 5, 7]
    assert ids(filters.filter_multi(fact, regioes=["Sudeste"], periodos=["2024-02", "2024-04"])) == [3, 4]
    assert ids(filters.filter_single(fact, uf="BA")) == [7]
