"""Checks of landed reports: what corrections changed, and whether subtotals add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import columns as C
from .ingest import VERSION, choose_versions, classify, normalize_numbers, parse_reports, present_columns, report_cells, row_digits

NUMBER = "decimal(38,6)"


def number_versions(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """The usable versions of each file name, numbered from 1 by landing time
    (``version``), and how many there are (``versions``).

    Versions that landed at the same time go by their bytes; only theirs are
    compared."""
    usable = versions.where("reason is null").select(*VERSION, "http_status", "measure", C.PERIODO)
    times = usable.groupBy("file", "fetched_at").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    contents = reports.join(times, ["file", "fetched_at"], "left_semi").select("file", "fetched_at", F.xxhash64("content").alias("_digest"), "content")
    contents = contents.groupBy(*VERSION).agg(F.min("content").alias("_content"))
    of_file = Window.partitionBy("file")
    numbered = usable.join(contents, VERSION, "left").withColumn(
        "version", F.row_number().over(of_file.orderBy("fetched_at", "_content", "http_status")))
    return numbered.withColumn("versions", F.count("*").over(of_file)).drop("_content", "http_status")


def report_revisions(reports: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """The cells that changed from one usable version of a report to the next.

    One row per ``file``, later ``version``, ``entidade`` (the municipality's
    code, or its name without one) and subgroup, with ``old_value`` and
    ``new_value``.  A cell that one of the two versions lacks has no value
    there, which differs from 0.  Where a version repeats a cell, its first
    one by line and column counts; the order of lines and columns is free.
    """
    versions, lines = parse_reports(reports, encoding)
    numbered = number_versions(versions, reports).where("versions > 1")
    names = F.broadcast(numbered)  # names of reports only, so their lines and cells stay where they are
    cells = report_cells(lines.join(names, VERSION, "left_semi")).drop("measure", C.PERIODO).join(names, VERSION)
    # Each cell is the new value of its version and the old value of the next one.
    roles = F.explode(F.array(*[F.struct((F.col("version") + i).alias("version"), F.lit(i == 0).alias("new")) for i in (0, 1)])).alias("_role")
    entity = F.coalesce(C.CODIGO, C.MUNICIPIO).alias("entidade")
    seen = cells.select("file", "versions", entity, C.SUBGRUPO, "value", F.struct("line", "col").alias("_place"), roles)
    seen = seen.where((F.col("_role.version") > 1) & (F.col("_role.version") <= F.col("versions")))
    first = lambda role: F.min_by("value", F.when(role, F.col("_place"))).cast(NUMBER)
    changes = seen.groupBy("file", F.col("_role.version").alias("version"), "entidade", C.SUBGRUPO).agg(
        first(~F.col("_role.new")).alias("old_value"), first(F.col("_role.new")).alias("new_value"))
    changes = changes.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    later = numbered.select("file", "version", "fetched_at", "measure", C.PERIODO)
    return changes.join(later, ["file", "version"]).select(
        "file", "version", "fetched_at", "entidade", C.SUBGRUPO, "measure", C.PERIODO, "old_value", "new_value")


def reconcile_reports(reports: DataFrame, geography: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """The subtotals of each loaded report against the sums of its own detail.

    One row per cell of a region, state or grand total row: ``reported`` is its
    value, ``detail`` the sum of the same column over the municipalities of that
    region or state (for the grand total over all rows with a code or a name of their own), and
    ``difference`` what is reported too much.  Agreeing cells are listed too.
    """
    versions, lines = parse_reports(reports, encoding)
    # Names of reports only, so their lines stay where they are.
    read = lines.join(F.broadcast(choose_versions(versions).where("read").select(*VERSION)), VERSION, "left_semi")
    level, _, _ = classify(F.col("cells"))
    cells = read.select("file", "line", "header", "columns", "cells", level.alias("level"), row_digits(F.col("cells")).alias("_digits"))

    def values(rows: DataFrame) -> DataFrame:
        cells = rows.select("*", F.explode(present_columns(rows)).alias("col"))
        cells = cells.withColumn(C.SUBGRUPO, F.get("header", F.col("col"))).withColumn("raw_value", F.get("cells", F.col("col")))
        return normalize_numbers(cells.drop("header", "columns", "cells"))

    codigo = F.when(F.col("level") != "total", F.col("_digits"))
    subtotals = values(cells.where(F.col("level").isin("region", "state", "total"))).select(
        "file", "line", F.col("col").cast("int").alias("col"), "level", codigo.alias("codigo"), C.SUBGRUPO, F.col("value").cast(NUMBER).alias("reported"))

    states = geography.where(F.length("prefixo") == 2).select(F.col("prefixo").alias("_state"), F.col("codigo_regiao").alias("_region"))
    detail = values(cells.where(F.col("level").isin("municipality", "uncoded")))
    own_state = F.when(F.col("level") == "municipality", F.substring("_digits", 1, 2))
    detail = detail.withColumn("_own", own_state).join(states, F.col("_own") == F.col("_state"), "left")
    scope = lambda name, code: F.struct(F.lit(name).alias("_level"), code.alias("_codigo"))
    scopes = F.array(scope("total", F.lit("")), scope("state", F.col("_own")), scope("region", F.col("_region")))
    sums = detail.select(F.col("file").alias("_file"), F.col("col").alias("_col"), "value", F.explode(scopes).alias("s")).where("s._codigo is not null")
    sums = sums.groupBy("_file", "_col", "s._level", "s._codigo").agg(F.sum("value").alias("_detail"))

    same: Column = (F.col("file") == F.col("_file")) & (F.col("col") == F.col("_col")) & (F.col("level") == F.col("_level"))
    joined = subtotals.join(sums, same & (F.coalesce("codigo", F.lit("")) == F.col("_codigo")), "left")
    added = F.coalesce("_detail", F.lit(0)).cast(NUMBER)
    return joined.select(*subtotals.columns, added.alias("detail"), (F.col("reported") - added).cast(NUMBER).alias("difference"))
