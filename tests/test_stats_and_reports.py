"""Statistics, consolidation, labels, filters and sampling on small made-up rows."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from painel import columns as C
from painel.functions.labels import amount_label, count_label
from painel.operators import consolidate, filters, reports, sampling, stats

SCHEMA = (
    "id bigint, municipio string, codigo_municipio string, uf string, regiao string, "
    "subgrupo_procedimento string, periodo string, quantidade_aprovada bigint, valor_aprovado double, "
    "data_extracao timestamp_ntz"
)
T0 = datetime.datetime(2024, 1, 31)


def fact(spark, rows):
    """rows: (id, qty, amount) or full tuples; other columns get defaults."""
    full = []
    for r in rows:
        if len(r) == 3:
            i, q, v = r
            full.append((i, f"M{i % 3}", f"35000{i % 3}", "SP", "Sudeste", "0101 X", "2024-01", q, v, T0))
        else:
            full.append(r)
    return spark.createDataFrame(full, SCHEMA)


VALUES = [0, -1, 1, 2, 2, 3, 3, 7, 20, 100]


@pytest.fixture(scope="module")
def sample_fact(spark):
    return fact(spark, [(i, v, float(v)) for i, v in enumerate(VALUES)])


def as_dict(df):
    return df.first().asDict()


def test_statistics_example(sample_fact):
    b = as_dict(stats.basic_stats(sample_fact))
    assert (b["n"], b["total"], b["mean"], b["min_valor"], b["max_valor"]) == (8, 138.0, 17.25, 1.0, 100.0)
    c = as_dict(stats.central_tendency(sample_fact))
    assert (c["mean"], c["median"], c["mode"]) == (17.25, 3.0, 2.0)
    d = as_dict(stats.dispersion(sample_fact))
    assert d["variance"] == pytest.approx(1156.5) and d["std"] == pytest.approx(34.007352, abs=1e-6)
    assert d["range"] == 99.0 and d["cv"] == pytest.approx(34.007352 / 17.25 * 100, rel=1e-6)
    q = as_dict(stats.quantiles(sample_fact))
    assert [q[k] for k in ("p10", "q1", "q2", "q3", "p90", "iqr")] == pytest.approx([1.7, 2, 3, 10.25, 44, 8.25])
    s = as_dict(stats.shape_stats(sample_fact))
    assert s["skewness"] == pytest.approx(2.655989, abs=1e-6) and s["kurtosis"] == pytest.approx(7.189296, abs=1e-6)
    out = stats.extreme_outliers(sample_fact).collect()
    assert [(r["valor"], r["fence"]) for r in out] == [(100.0, 35.0)]
    table = stats.summary_table(sample_fact).collect()
    assert [r["statistic"] for r in table] == stats.SUMMARY_ORDER
    assert [r["ord"] for r in table] == list(range(1, 20))


def test_statistics_match_pandas_on_edges(spark):
    pd = pytest.importorskip("pandas")
    cases = {"empty": [], "one": [5], "two": [1, 2], "three": [1, 2, 4], "constant": [3, 3, 3, 3, 3],
             "ties": [1, 1, 2, 2, 9, 9, 9, 4]}
    for name, vals in cases.items():
        df = fact(spark, [(i, v, float(v)) for i, v in enumerate(vals)])
        got = {r["statistic"]: r["value"] for r in stats.summary_table(df).collect()}
        s = pd.Series(vals, dtype="float64")
        assert got["n"] == len(vals), name
        if not vals:
            assert got["sum"] == 0 and all(got[k] is None for k in ("mean", "median", "mode", "std", "q1")), name
            continue
        assert got["median"] == pytest.approx(s.median()), name
        assert got["mode"] == s.mode().min(), name
        assert got["q1"] == pytest.approx(s.quantile(0.25)) and got["p90"] == pytest.approx(s.quantile(0.9)), name
        for key, expected in (("std", s.std()), ("skewness", s.skew()), ("kurtosis", s.kurt())):
            if len(vals) < {"std": 2, "skewness": 3, "kurtosis": 4}[key]:
                assert got[key] is None, (name, key)
            elif name == "constant":
                assert got[key] == 0.0, (name, key)
            else:
                assert got[key] == pytest.approx(expected, rel=1e-9), (name, key)


def test_histogram_counts_and_single_bin(spark, sample_fact):
    h = stats.histogram(sample_fact).collect()
    assert len(h) == 50 and sum(r["count"] for r in h) == 8
    assert h[-1]["count"] == 1 and h[0]["lo"] == 1.0 and h[-1]["hi"] == pytest.approx(100.0)
    flat = stats.histogram(fact(spark, [(i, 4, 4.0) for i in range(5)])).collect()
    assert [(r["bin"], r["count"]) for r in flat] == [(1, 5)]
    assert stats.histogram(fact(spark, [(1, 0, 0.0)])).count() == 0


def test_box_summary_whiskers(spark, sample_fact):
    row = stats.box_summary(sample_fact).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 10.25)
    assert (row["whisker_lo"], row["whisker_hi"], row["n_outliers"]) == (1.0, 20.0, 1)


def test_exact_quantiles_against_sorting_many_values(spark):
    import random

    rnd = random.Random(7)
    vals = [round(rnd.lognormvariate(3, 2), 2) for _ in range(5000)] + [17.0] * 2000
    df = fact(spark, [(i, 1, v) for i, v in enumerate(vals)])
    q = as_dict(stats.quantiles(df, C.VALOR))
    xs = sorted(vals)

    def interp(p):
        h = (len(xs) - 1) * p
        lo = math.floor(h)
        return xs[lo] + (h - lo) * (xs[min(lo + 1, len(xs) - 1)] - xs[lo])

    for k, p in stats.QUANTILE_PROBS.items():
        assert q[k] == pytest.approx(interp(p), rel=1e-12)


@pytest.mark.parametrize(
    "rows, merged, first",
    [
        ([(5, 0.0), (0, 9.5)], (5, 9.5), (5, 0.0)),
        ([(0, 9.5), (5, 0.0)], (5, 9.5), (0, 9.5)),
        ([(5, 0.0), (7, 0.0)], (5, 0.0), (5, 0.0)),
        ([(0, 0.0), (7, 0.0), (9, 0.0)], (7, 0.0), (0, 0.0)),
        ([(-2, 0.0), (7, 0.0)], (-2, 0.0), (-2, 0.0)),
        ([(0, 0.0), (-2, 0.0)], (0, 0.0), (0, 0.0)),
    ],
)
def test_merge_and_dedup(spark, rows, merged, first):
    df = fact(spark, [(10 + i, "A", "3500001", "SP", "Sudeste", "0101 X", "2024-01", q, v, T0)
                      for i, (q, v) in enumerate(rows)])
    m = consolidate.merge_measures(df).collect()
    assert [(r[C.QTD], r[C.VALOR]) for r in m] == [merged] and m[0][C.ID] == 10
    d = consolidate.dedup_keep_first(df).collect()
    assert [(r[C.QTD], r[C.VALOR]) for r in d] == [first]
    again = consolidate.merge_measures(consolidate.merge_measures(df))
    assert [(r[C.QTD], r[C.VALOR]) for r in again.collect()] == [merged]


def test_merge_keeps_namesakes_apart_and_blank_codes_by_name(spark):
    rows = [
        (1, "Bom Lugar", "2200001", "PI", "Nordeste", "S", "2024-01", 5, 0.0, T0),
        (2, "Bom Lugar", "4300001", "RS", "Sul", "S", "2024-01", 0, 9.0, T0),
        (3, "Sem registro", "", None, None, "S", "2024-01", 2, 0.0, T0),
        (4, "Sem registro", None, None, None, "S", "2024-01", 0, 4.0, T0),
    ]
    df = fact(spark, rows)
    by_code = {r[C.ID]: (r[C.QTD], r[C.VALOR]) for r in consolidate.merge_measures(df).collect()}
    assert by_code == {1: (5, 0.0), 2: (0, 9.0), 3: (2, 4.0)}
    by_name = {r[C.ID]: (r[C.QTD], r[C.VALOR]) for r in consolidate.merge_measures(df, key="name").collect()}
    assert by_name == {1: (5, 9.0), 3: (2, 4.0)}


def test_labels(spark):
    df = spark.createDataFrame([(999.0,), (1500.0,), (999999.0,), (2500000000.0,), (12.5,), (1234567.0,)], "x double")
    compact = [(r[0], r[1]) for r in df.select(count_label(F.col("x")), amount_label(F.col("x"))).collect()]
    assert [c for c, _ in compact[:4]] == ["999", "1.5K", "1000.0K", "2.5B"]
    assert [a for _, a in compact[4:]] == ["R$ 12.50", "R$ 1.23M"]
    full = df.where(F.col("x") == 1500.0).select(count_label(F.col("x"), "full"), amount_label(F.col("x"), "full"))
    assert tuple(full.first()) == ("1,500", "R$ 1,500.00")


def test_search_and_pages(spark):
    names = ["São Paulo", "SAO PAULO", "Santo André", None, "a\\b", "100% Norte"]
    df = fact(spark, [(i, n, "3500001", "SP", "Sudeste", "S", "2024-01", 1, 1.0, T0) for i, n in enumerate(names)])

    def hits(text):
        return sorted(r[C.MUNICIPIO] for r in filters.search_municipality(df, text).collect())

    assert hits("paulo") == ["SAO PAULO", "São Paulo"]
    assert hits("s_o") == ["SAO PAULO", "São Paulo"]
    assert hits("SÃO") == []
    assert hits("\\") == ["a\\b"]
    assert hits("0%n") == ["100% Norte"]
    assert len(hits("")) == 5
    for n, pages in ((0, 1), (50, 1), (51, 2)):
        rows = fact(spark, [(i, 1, 1.0) for i in range(n)]) if n else df.limit(0)
        assert filters.page_count(rows).first()["total_paginas"] == pages


def test_sample_rows_is_exact_and_repeatable(spark):
    df = fact(spark, [(i, i % 7, float(i)) for i in range(3000)])
    a = sorted(r[C.ID] for r in sampling.sample_rows(df, 500, seed=42).collect())
    b = sorted(r[C.ID] for r in sampling.sample_rows(df.repartition(7), 500, seed=42).collect())
    c = sorted(r[C.ID] for r in sampling.sample_rows(df, 500, seed=43).collect())
    assert len(a) == 500 and len(set(a)) == 500 and a == b and a != c
    assert sampling.sample_rows(df, 5000, seed=1).count() == 3000


@pytest.mark.parametrize("m", [C.QTD, C.VALOR])
def test_order_statistics_match_one_exact_aggregate(spark, data_root, m):
    import os

    from pyspark.sql import functions as F

    from painel.sources.tables import read_fact

    rows = read_fact(spark, os.path.join(data_root, "odd"))
    value = F.col(m).cast("double")
    shares = F.array(*[F.lit(p) for p in (0.1, 0.25, 0.5, 0.75, 0.9)])
    expected, mode = rows.where(value > 0).agg(F.percentile(value, shares), F.mode(value, deterministic=True)).first()
    found = as_dict(stats.quantiles(rows, m))
    assert all(math.isclose(found[k], x, rel_tol=1e-12) for k, x in zip(("p10", "q1", "q2", "q3", "p90"), expected))
    assert as_dict(stats.central_tendency(rows, m))["mode"] == mode


def test_leading_pairs_and_their_matrix_read_the_table_once(spark, data_root):
    import os

    from painel import jobs

    plan = jobs.heatmap_matrix(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_leading_pairs_worked_out_by_hand(spark):
    # State C leads through B2 and B1, A comes next; B has only a negative count in B1 and no positive one.
    counts = [("A", "B1", 5), ("A", "B2", 10), ("A", "B2", -1), ("C", "B2", 30), ("C", "B1", 4), ("B", "B1", -7), ("B", "B3", 3), ("", "B1", 90), (None, "B3", 1), ("C", "B2", None)]
    rows = spark.createDataFrame(counts, f"{C.UF} string, {C.SUBGRUPO} string, {C.QTD} bigint")
    pairs = reports.top_by_top(rows, n_states=2, n_subgroups=2)
    assert sorted(tuple(r) for r in pairs.collect()) == [("A", "B1", 5), ("A", "B2", 9), ("C", "B1", 4), ("C", "B2", 30)]
    every = reports.top_by_top(rows, n_states=3, n_subgroups=3)
    matrix = {(r[C.UF], r[C.SUBGRUPO]): (r["uf_ord"], r["sub_ord"], r["total"]) for r in reports.heatmap_matrix(every).collect()}
    assert matrix == {
        ("A", "B1"): (1, 1, 5), ("A", "B2"): (1, 2, 9), ("A", "B3"): (1, 3, 0),
        ("B", "B1"): (2, 1, -7), ("B", "B2"): (2, 2, 0), ("B", "B3"): (2, 3, 3),
        ("C", "B1"): (3, 1, 4), ("C", "B2"): (3, 2, 30), ("C", "B3"): (3, 3, 0)}
