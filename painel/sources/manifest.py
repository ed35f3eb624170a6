"""The extraction calendar (month x measure units) and the units still
missing from the load ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import columns as C
from ..functions.filenames import MONTH_WORDS


def extraction_manifest(
    spark: SparkSession,
    start: str = "2024-01",
    end: str = "2026-01",
    measures: Sequence[str] = C.MEASURES,
    months: int | None = None,
) -> DataFrame:
    """One row per (month, measure) from ``start`` to ``end`` (YYYY-MM):
    periodo, measure, archive ``qabrYYMM.dbf``, label ``Mmm/YYYY`` and the
    landing file name; optionally only the first ``months`` months."""
    for m in measures:
        C.measure(m)
    words = F.array(*[F.lit(w.capitalize()) for w in MONTH_WORDS])
    cal = spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")), F.expr("interval 1 month")
            )
        ).alias("_d")
    )
    if months is not None:
        cal = cal.orderBy("_d").limit(months)
    label = F.concat(F.element_at(words, F.month("_d")), F.lit("/"), F.year("_d").cast("string"))
    units = cal.select(
        F.date_format("_d", "yyyy-MM").alias(C.PERIODO),
        F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"),
        F.concat(F.lit("qabr"), F.date_format("_d", "yyMM"), F.lit(".dbf")).alias("archive"),
        label.alias("label"),
        F.element_at(words, F.month("_d")).alias("_word"),
        F.year("_d").cast("string").alias("_year"),
    )
    return units.select(
        C.PERIODO,
        "measure",
        "archive",
        "label",
        F.concat_ws("_", F.col("measure"), F.concat(F.col("_word"), F.lit("-"), F.col("_year"))).alias("file"),
    )


def missing_extractions(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest units with no ledger row of that month and measure with
    more than 0 rows; such units are fetched again."""
    loaded = ledger.where(F.coalesce(F.col("registros_inseridos"), F.lit(0)) > 0).select(
        C.PERIODO, F.col("tipo_conteudo").alias("measure")
    )
    return manifest.join(loaded, [C.PERIODO, "measure"], "left_anti").select(C.PERIODO, "measure", "archive", "label")
