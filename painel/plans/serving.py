"""The serving copy read by the dashboard when the full table is absent: a
repeatable sample of the fact table plus a KPI snapshot of the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..operators.reports import kpis
from ..operators.sampling import sample_rows
from .store import SAMPLE, SNAPSHOT, Store


def serving_extract(store: Store, fact: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Write the sampled copy (``sample_rows(n, seed)``) and the one-row KPI
    snapshot of the whole table; returns the snapshot."""
    store.write(sample_rows(fact, n, seed), SAMPLE, mode="overwrite")
    store.write(kpis(fact), SNAPSHOT, mode="overwrite")
    return store.read(SNAPSHOT)


def open_fact(spark: SparkSession, full_path: str, store: Store) -> DataFrame:
    """The full fact table, or the sampled serving copy in ``store`` where there is no such
    path.  Any other failure to read the table is raised."""
    try:
        return spark.read.parquet(full_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store.read(SAMPLE)
