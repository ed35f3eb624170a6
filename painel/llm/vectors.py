"""What the vector searches share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """Whether a vector is neither null nor empty and all its numbers are finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(v) > 0), F.lit(False))


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each ``query_id`` with the largest ``score``, ties to
    the smaller ``vec_id``, with their ``rank`` from 1."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def first_places(query: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Of cells (query, row, score), those with the ``k`` largest scores of
    each query, ties to the smaller row."""
    best = np.lexsort((row, -score, query))
    sorted_ = query[best]
    return best[np.arange(len(best)) - np.searchsorted(sorted_, sorted_) < k]
