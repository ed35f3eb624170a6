"""Exact top-k search by Fagin's threshold algorithm.

The vectors are dealt into blocks, and each block keeps one list per dimension,
sorted by the number in that dimension.  A query goes down the lists from the
end that its sign favours, and scores every vector it meets.  A vector not met
down to some depth can score no more than the numbers at that depth give
together.  Once this bound is below the query's k-th best score, it stops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import best_per_query, first_places, usable

#: Vectors of a block, queries that meet it in one task, and the depth of the first stop.
BLOCK_ROWS, QUERY_ROWS = 4_096, 2_048
FIRST_DEPTH = 8


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows (whole numbers), ties to the smaller id:
    positions of queries and rows, and scores.  Rows with a query's own id are
    left out.  The queries go down the lists in step, so what one meets is
    scored for all that are still searching."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    n, size = rows.shape
    # Products of doubles are exact up to 2^53 and much faster.
    exact = np.abs(rows).max(initial=0).astype(float) * np.abs(queries).max(initial=0) * size < 2**53
    kind = np.float64 if exact else np.int64
    lists = np.argsort(rows, axis=0, kind="stable")
    sorted_rows = np.take_along_axis(rows, lists, axis=0).astype(kind)
    values, asked = rows.astype(kind), queries.astype(kind)
    rising, falling = np.maximum(asked, 0), np.minimum(asked, 0)
    scores = np.full((len(queries), n), np.iinfo(np.int64).min, np.int64)
    met, searching, depth = np.zeros(n, bool), np.arange(len(queries)), FIRST_DEPTH
    while len(searching):
        depth = min(depth, n)
        new = np.zeros(n, bool)
        new[lists[n - depth :, (rising[searching] > 0).any(axis=0)].ravel()] = True
        new[lists[:depth, (falling[searching] < 0).any(axis=0)].ravel()] = True
        if depth == n:
            new[:] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores[np.ix_(searching, new)] = asked[searching] @ values[new].T
        scores[query_ids[:, None] == ids] = np.iinfo(np.int64).min
        if depth == n or met.all():
            break
        bound = rising[searching] @ sorted_rows[n - depth - 1] + falling[searching] @ sorted_rows[depth]
        kth = np.partition(scores[searching], -min(k, n), axis=1)[:, -min(k, n)]
        searching = searching[kth <= bound]
        depth *= 4
    least = np.partition(scores, -min(k, n), axis=1)[:, -min(k, n)]
    q, r = np.nonzero((scores >= least[:, None]) & (scores > np.iinfo(np.int64).min))
    best = first_places(q, scores[q, r], r, k)
    return q[best], order[r[best]], scores[q, r][best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, where
    every number x counts as floor(scale * x).

    ``vectors`` and ``queries`` share the two named columns (ids are whole
    numbers); others are left out.  Vectors that are null or empty, or hold a
    null or non-finite number, take no part; vectors meet those of their own
    length only.  A query doesn't find rows with its own id, and repeated rows
    count once.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (long), ties to the smaller id.
    """
    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
        return df.where(usable(vector_col) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"))

    base, asked = whole(vectors), whole(queries)
    blocks, groups = (max(1, -(-df.count() // most)) for df, most in ((base, BLOCK_ROWS), (asked, QUERY_ROWS)))
    size = F.size("vector").alias("size")
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = base.select("id", "vector", size, own(blocks).alias("block"), each(groups).alias("group"))
    asked = asked.select("id", "vector", size, own(groups).alias("group"), each(blocks).alias("block"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        queries, rows = queries.drop_duplicates("id"), rows.drop_duplicates("id")
        query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        q, r, score = threshold_search(np.stack(queries["vector"].to_numpy()), query_ids, np.stack(rows["vector"].to_numpy()), ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": score})

    keys = ("size", "block", "group")
    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    return best_per_query(found.distinct(), k)
