"""Properties over the stored fact table of the small folders."""

import os

import pytest
from pyspark.sql import functions as F

from painel import columns as C
from painel.operators import consolidate, filters, reports
from painel.sources.tables import read_fact


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return read_fact(spark, os.path.join(data_root, "odd"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_idempotent_and_independent_of_partitioning(fact):
    once = consolidate.merge_measures(fact)
    assert rows(once) == rows(consolidate.merge_measures(fact.repartition(13, C.ID)))
    assert rows(consolidate.merge_measures(once)) == rows(once)
    keys = fact.select(*consolidate.merge_key("code")).distinct().count()
    assert once.count() == keys


def test_pages_concatenate_to_the_sorted_table(fact):
    subset = filters.filter_single(fact, uf="SP")
    pages = [r for p in (1, 2, 3) for r in filters.browse_page(subset, p, 25).collect()]
    order = [F.col(c).asc_nulls_first() for c in filters.BROWSE_ORDER]
    assert [tuple(r) for r in pages] == [tuple(r) for r in subset.orderBy(*order).limit(75).collect()]


def test_region_shares_sum_to_100(fact):
    shares = reports.region_share(fact).agg(F.sum("pct_qtd"), F.sum("pct_valor")).first()
    assert shares[0] == pytest.approx(100.0) and shares[1] == pytest.approx(100.0)


def test_region_subtotals_equal_their_states(fact):
    tree = reports.geo_hierarchy(fact)
    parents = {r[C.REGIAO]: r["total_qtd"] for r in tree.where(F.col("level") == "regiao").collect()}
    children = tree.where(F.col("level") == "uf").groupBy(C.REGIAO).agg(F.sum("total_qtd")).collect()
    assert parents == {r[0]: r[1] for r in children}


@pytest.mark.parametrize("m", [C.QTD, C.VALOR])
def test_approx_quantiles_within_rank_error(fact, m):
    import bisect
    import math

    from painel.operators import stats

    eps = 0.001
    values = sorted(float(r[0]) for r in fact.where(F.col(m) > 0).select(m).collect())
    n = len(values)
    got = stats.approx_quantiles(fact, m, eps).first().asDict()
    previous = -math.inf
    for name, p in stats.QUANTILE_PROBS.items():
        x = got[name]
        lo, hi = bisect.bisect_left(values, x) + 1, bisect.bisect_right(values, x)
        target = math.ceil(p * n)
        assert lo <= hi, (name, x)
        assert max(lo - target, target - hi, 0) <= eps * n, (name, x, lo, hi, target)
        assert x >= previous
        previous = x


def test_sampled_box_summary_within_its_error_bound(spark, data_root):
    import math

    import pandas as pd

    from painel import jobs

    folder = os.path.join(data_root, "sf0.01")
    full = read_fact(spark, folder)
    eligible = full.where((F.col(C.QTD) > 0) & F.col(C.REGIAO).isNotNull() & (F.col(C.REGIAO) != ""))
    assert eligible.count() > 50_000
    values = pd.DataFrame(eligible.select(C.REGIAO, F.col(C.QTD).cast("double").alias("v")).collect(),
                          columns=[C.REGIAO, "v"])
    sampled = jobs.sampled_box_summary(spark, folder).collect()
    total = sum(r["n"] for r in sampled)
    assert total == 50_000
    for r in sampled:
        v = values[values[C.REGIAO] == r[C.REGIAO]]["v"]
        e = 3 / math.sqrt(200_000 * r["n"] / total)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = v.quantile(max(0.0, p - e)), v.quantile(min(1.0, p + e))
            assert lo <= r[name] <= hi, (r[C.REGIAO], name, lo, r[name], hi)


def test_sampled_histogram_bins_the_sample_and_marks_the_full_data(spark, data_root):
    from painel import jobs
    from painel.operators import stats

    folder = os.path.join(data_root, "sf0.01")
    full = read_fact(spark, folder)
    bins = jobs.sampled_histogram(spark, folder).collect()
    positive = full.where(F.col(C.QTD) > 0).count()
    assert len(bins) == 50 and sum(r["count"] for r in bins) == min(10_000, positive)
    markers = stats.central_tendency(full).first()
    assert all(r["mean"] == markers["mean"] and r["median"] == markers["median"] for r in bins)
