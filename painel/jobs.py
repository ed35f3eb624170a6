"""One job per query: ``job(spark, folder) -> DataFrame``.

``folder`` is a table folder holding ``producao_ambulatorial.parquet``,
``relatorios.parquet``, ``extracao_metadata.parquet`` and
``geografia.parquet``.  Each job reads whole tables from it and runs the
operator with the dashboard's default parameters (measure: approved count).
Jobs that write tables write under :func:`painel.session.output_root`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import columns as C
from .functions.filenames import measure_from_name, period_from_name
from .functions.labels import format_report as _format_report
from .operators import audit, consolidate, filters, forecast, geography, ingest, pages, reports, sampling, stats
from .plans import export, loads, serving
from .plans.store import FACT_REJECTS, FORECASTS, LEDGER, REJECTS, Store, read_fact_files, skipped_files
from .plans.store import write_fact as _write_fact
from .session import join, new_run_dir, output_root
from .sources.manifest import extraction_manifest
from .sources.manifest import missing_extractions as _missing
from .sources.tables import read_fact, read_geography, read_ledger, read_reports, table_path
from .streaming.ingest_stream import stream_ingest_reports as _stream

# -- indicators, views and series --------------------------------------------


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpis(read_fact(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_summary(read_fact(spark, folder))


def by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_state_month(read_fact(spark, folder))


def by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_region_month(read_fact(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_series(read_fact(spark, folder))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_share(read_fact(spark, folder))


def region_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_stats(read_fact(spark, folder), C.QTD)


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_stats(read_fact(spark, folder), C.QTD)


def geo_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geo_hierarchy(read_fact(spark, folder))


def qty_vs_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.qty_vs_amount(read_fact(spark, folder))


def region_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_series(read_fact(spark, folder))


def region_series_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_series_totals(read_fact(spark, folder))


def top_by_top(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_by_top(read_fact(spark, folder))


def heatmap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heatmap_matrix(reports.top_by_top(read_fact(spark, folder)))


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_totals(read_fact(spark, folder))


def top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_municipalities(read_fact(spark, folder))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states(read_fact(spark, folder), C.QTD)


def top_states_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states_totals(read_fact(spark, folder))


def top_subgroup_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_subgroup_stats(read_fact(spark, folder), C.QTD)


def top_subgroups(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_subgroups(read_fact(spark, folder))


# -- filters and browse -------------------------------------------------------


def filter_multi(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_multi(read_fact(spark, folder))


def filter_single(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_single(read_fact(spark, folder))


def search_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return filters.search_municipality(read_fact(spark, folder), "")


def filter_multi_selection(spark: SparkSession, folder: str) -> DataFrame:
    """One region in the same month of two years."""
    return filters.filter_multi(read_fact(spark, folder), regioes=["Nordeste"], periodos=["2024-03", "2025-03"])


def search_municipality_text(spark: SparkSession, folder: str) -> DataFrame:
    return filters.search_municipality(read_fact(spark, folder), "são")


def home_page(spark: SparkSession, folder: str) -> DataFrame:
    """The home page for two regions and two large subgroups."""
    subgroups = ["0202 Análises de amostras clínicas", "0301 Consultas e atendimentos"]
    return pages.home_page(filters.filter_multi(read_fact(spark, folder), regioes=["Nordeste", "Sudeste"], subgrupos=subgroups))


def statistics_page(spark: SparkSession, folder: str) -> DataFrame:
    return pages.statistics_page(read_fact(spark, folder), C.VALOR)


def monthly_variation(spark: SparkSession, folder: str) -> DataFrame:
    return pages.monthly_variation(read_fact(spark, folder))


def active_rows(spark: SparkSession, folder: str) -> DataFrame:
    return filters.active_rows(read_fact(spark, folder), C.QTD)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    return filters.facet_values(read_fact(spark, folder))


def cascading_states(spark: SparkSession, folder: str) -> DataFrame:
    return filters.cascading_states(read_fact(spark, folder))


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    fact = filters.search_municipality(filters.filter_single(read_fact(spark, folder)), "")
    return filters.page_count(fact)


def browse_page(spark: SparkSession, folder: str) -> DataFrame:
    return filters.display_columns(filters.browse_page(read_fact(spark, folder), 1, 50))


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filtered_kpis(read_fact(spark, folder))


# -- statistics and sampling --------------------------------------------------


def basic_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.basic_stats(read_fact(spark, folder), C.QTD)


def central_tendency(spark: SparkSession, folder: str) -> DataFrame:
    return stats.central_tendency(read_fact(spark, folder), C.QTD)


def dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return stats.dispersion(read_fact(spark, folder), C.QTD)


def quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.quantiles(read_fact(spark, folder), C.QTD)


def shape_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.shape_stats(read_fact(spark, folder), C.QTD)


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    return stats.summary_table(read_fact(spark, folder), C.QTD)


def filtered_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    return stats.summary_table(filters.filter_multi(read_fact(spark, folder)), C.QTD)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.histogram(read_fact(spark, folder), C.QTD)


def sampled_histogram(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_fact(spark, folder)
    drawn = sampling.sample_rows(fact.where(fact[C.QTD] > 0), 10_000, seed=42)
    return stats.histogram(fact, C.QTD, sample=drawn)


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.box_summary(read_fact(spark, folder), C.QTD)


def sampled_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    fact = read_fact(spark, folder)
    eligible = fact.where((fact[C.QTD] > 0) & C.known(C.REGIAO))
    return stats.box_summary(fact, C.QTD, sample=sampling.sample_rows(eligible, 50_000, seed=42))


def extreme_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return stats.extreme_outliers(read_fact(spark, folder), C.QTD)


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_quantiles(read_fact(spark, folder), C.QTD)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_rows(read_fact(spark, folder), 10_000, seed=42)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Write next month's forecasts; return how last month's would have done."""
    fact = read_fact(spark, folder)
    _store(spark, "demand_forecast").write(forecast.next_month(fact), FORECASTS)
    return forecast.demand_forecast(fact)


# -- report parsing -------------------------------------------------------------


def _scanned(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.scan_reports(read_reports(spark, folder))


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Crosstab payloads of every landed version: pre blocks, bare text and
    the first table of other HTML pages.  Exact repeated rows count once; only
    reports that landed more than once at one time are compared."""
    reports = read_reports(spark, folder)
    version = ["file", "fetched_at"]
    repeated = reports.groupBy(*version).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in version])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in version]

    def payloads(kept: DataFrame) -> DataFrame:
        p = ingest.with_payloads(ingest.scan_reports(ingest.spread(kept)))
        payload = F.when(F.col("kind") == "html", F.col("table_payload")).otherwise(F.col("payload"))
        return ingest.computed(p.select(*version, payload.alias("payload")), version).where(F.col("payload").isNotNull())

    compared = payloads(reports.join(repeated, same, "left_semi")).withColumn("_digest", F.sha2("payload", 256))
    once = compared.dropDuplicates([*version, "_digest"]).drop("_digest")
    return payloads(reports.join(repeated, same, "left_anti")).unionByName(once)


def _framed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.frame_lines(_payloads(spark, folder), keep=["file", "fetched_at"])


def scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder)


def triage_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.triage_reports(_scanned(spark, folder))


def extract_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.extract_payloads(_scanned(spark, folder))


def html_table_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.html_table_payloads(_scanned(spark, folder))


def frame_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.frame_rows(_payloads(spark, folder))


def tag_periods(spark: SparkSession, folder: str) -> DataFrame:
    files = read_reports(spark, folder).select("file").distinct()
    return files.select("file", period_from_name(F.col("file")).alias(C.PERIODO))


def tag_measures(spark: SparkSession, folder: str) -> DataFrame:
    files = read_reports(spark, folder).select("file").distinct()
    return files.select("file", measure_from_name(F.col("file")).alias("measure"))


def classify_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.classify_rows(_framed(spark, folder))


def unpivot_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.unpivot_cells(_framed(spark, folder))


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_numbers(ingest.unpivot_cells(_framed(spark, folder)))


def _ingested(spark: SparkSession, folder: str, merge: bool = True) -> ingest.Ingested:
    reports = read_reports(spark, folder)
    return ingest.ingest_reports(reports, read_geography(spark, folder), ingest.load_time(reports), merge=merge)


def route_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of every landed version whose file name tells its month and measure."""
    period, measure = period_from_name(F.col("file")), measure_from_name(F.col("file"))
    cells = normalize_numbers(spark, folder).withColumn(C.PERIODO, period).withColumn("measure", measure)
    known = cells.where(F.col(C.PERIODO).isNotNull() & F.col("measure").isNotNull())
    return ingest.route_measures(known, ingest.load_time(read_reports(spark, folder))).select(
        "file", "fetched_at", "line", "col", C.CODIGO, C.MUNICIPIO, C.SUBGRUPO, C.PERIODO, C.QTD, C.VALOR, C.DATA)


def _store(spark: SparkSession, job: str) -> Store:
    return Store(spark, new_run_dir(spark, job))


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed report; the rejects and ledger are written to a
    new store and the consolidated fact rows are returned."""
    result = _ingested(spark, folder)
    store = _store(spark, "ingest_reports")
    store.write(result.rejects, REJECTS)
    store.write(result.ledger, LEDGER)
    return result.fact


def reject_reports(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "reject_reports")
    store.write(_ingested(spark, folder).rejects, REJECTS)
    return store.read(REJECTS)


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What each corrected report changed, cell by cell."""
    return audit.report_revisions(read_reports(spark, folder))


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every subtotal of the loaded reports beside the sum of its detail."""
    return audit.reconcile_reports(read_reports(spark, folder), read_geography(spark, folder))


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_reports(spark, folder)
    return loads.record_loads(_store(spark, "load_ledger"), reports, read_geography(spark, folder), ingest.load_time(reports))


def enrich_geography(spark: SparkSession, folder: str) -> DataFrame:
    return geography.enrich_geography(read_fact(spark, folder), read_geography(spark, folder))


def merge_measures(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.merge_stored(read_fact(spark, folder), order=C.ID, key="code")


def merge_measures_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.merge_stored(read_fact(spark, folder), order=C.ID, key="name")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.dedup_keep_first(read_fact(spark, folder), order=C.ID, key="code")


# -- loads ----------------------------------------------------------------------


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_reports(spark, folder)
    return loads.full_reload(_store(spark, "full_reload"), reports, read_geography(spark, folder), ingest.load_time(reports))


def staged_load(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_reports(spark, folder)
    return loads.staged_load(
        _store(spark, "staged_load"), read_fact(spark, folder), reports, read_geography(spark, folder),
        ingest.load_time(reports),
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_reports(spark, folder)
    return loads.incremental_load(
        _store(spark, "incremental_load"), read_fact(spark, folder), reports, read_geography(spark, folder),
        ingest.load_time(reports),
    )


def resume_load(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_reports(spark, folder)
    return loads.resume_load(
        _store(spark, "resume_load"), reports, read_ledger(spark, folder), read_geography(spark, folder),
        ingest.load_time(reports),
    )


def consolidate_stored(spark: SparkSession, folder: str) -> DataFrame:
    return loads.consolidate_stored(_store(spark, "consolidate_stored"), read_fact(spark, folder))


def stream_ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    reports = read_reports(spark, folder)
    store = _store(spark, "stream_ingest_reports")
    return _stream(spark, folder, read_geography(spark, folder), store, ingest.load_time(reports),
                   glob=f"{C.REPORTS_TABLE}.parquet")


def write_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the valid fact rows; invalid rows and unreadable files are
    recorded as rejects."""
    paths, store = [table_path(folder, C.FACT_TABLE)], _store(spark, "write_fact")
    with store.load():
        written, _ = _write_fact(read_fact_files(spark, paths), store, mode="overwrite")
        store.write(skipped_files(spark, paths), FACT_REJECTS, mode="append")
    return written


def _serving_store(spark: SparkSession, folder: str) -> Store:
    """Where the serving copy of a table folder lies, for all jobs and runs."""
    return Store(spark, join(output_root(spark), "serving", hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]))


def serving_extract(spark: SparkSession, folder: str) -> DataFrame:
    return serving.serving_extract(_serving_store(spark, folder), read_fact(spark, folder), 50_000, 42)


def open_fact(spark: SparkSession, folder: str) -> DataFrame:
    return serving.open_fact(spark, table_path(folder, C.FACT_TABLE), _serving_store(spark, folder))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    target = join(new_run_dir(spark, "export_csv"), "dados_completos")
    return export.export_csv(filters.filter_single(read_fact(spark, folder)), target)


def missing_extractions(spark: SparkSession, folder: str) -> DataFrame:
    return _missing(extraction_manifest(spark), read_ledger(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    return _format_report(reports.by_state_month(read_fact(spark, folder)), style="compact")
