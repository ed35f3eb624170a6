"""Memory of Python workers, which live on from one job to the next."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame


def release_unused() -> None:
    """Give the system back what earlier tasks of this worker have freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


#: Rows that a worker gets at a time where each holds a whole text.
TEXT_ROWS = 500


def small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after telling its session to hand fewer rows at a time to
    Python workers.  A smaller number that is already set stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= TEXT_ROWS:
        conf.set(setting, str(TEXT_ROWS))
    return texts
