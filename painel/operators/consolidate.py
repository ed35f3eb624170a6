"""Consolidation of fact rows: one row per municipality, subgroup and month.

Count and amount of a month often arrive in separate files, so the loaders
store two half rows per key (one measure 0), sometimes a file twice.  The
merge keeps the first-loaded row and fills each measure that is 0 there
from the first-loaded row where it is positive.  It never sums.

Each merge is one ``groupBy`` on the key with ``min_by`` aggregates: partial
aggregation collapses repeated keys on the map side, so a hot key costs one
row per map task in the shuffle.  For that, each task sorts all rows that it
reads.  A stored table takes so few bytes a row that one task reads millions,
which don't fit into memory, while its keys repeat a few times only.  So
:func:`merge_stored` first deals the rows to tasks that merge them in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import columns as C

# The rows of one month are dealt in so many groups of municipalities, or in
# more where many tasks share the work.  Fewer groups give fewer files a month.
GROUPS = 32
GROUP = "_group"
# Rows that a task merges in memory, with room to spare for uneven groups.
TASK_ROWS = 250_000


def merge_key(key: str = "code", code: str = C.CODIGO) -> list[Column]:
    """Grouping columns: the code, or the name where the code is NULL or ''
    (key='code'); the name alone (key='name'); plus subgroup and month."""
    if key == "name":
        return [F.col(C.MUNICIPIO).alias("_k1"), F.col(C.SUBGRUPO).alias("_k3"), F.col(C.PERIODO).alias("_k4")]
    if key != "code":
        raise ValueError("key must be 'code' or 'name'")
    has_code = F.col(code).isNotNull() & (F.col(code) != "")
    return [
        F.when(has_code, F.col(code)).alias("_k1"),
        F.when(~has_code, F.col(C.MUNICIPIO)).alias("_k2"),
        F.col(C.SUBGRUPO).alias("_k3"),
        F.col(C.PERIODO).alias("_k4"),
    ]


def merge_measures(rows: DataFrame, order: Column | str = C.ID, key: str = "code", dealt_by: str | None = None) -> DataFrame:
    """Merge the count and amount halves of each key.

    ``order`` is the load order (lowest first).  Each measure (NULL as 0)
    keeps the first row's value if it is not 0, else takes the value of the
    first row where it is positive, else 0.  All other columns come from the
    first row.  Idempotent.

    ``dealt_by`` names a column that follows from the key and by which, with
    or without the month, the rows were dealt to tasks.  They are then merged
    where they are, and so are the result's rows, which keep the column.
    """
    at = F.col(order) if isinstance(order, str) else order
    dealt = [F.col(dealt_by)] if dealt_by else []
    # What the key or the load order tells needn't travel with the first row.
    known = {C.SUBGRUPO: F.col("_k3"), C.PERIODO: F.col("_k4")} | ({dealt_by: F.col(dealt_by)} if dealt_by else {})
    carried = {c: F.col(c) for c in rows.columns if c not in known}
    if isinstance(order, str):
        known[order] = F.col("_first._order")
        del carried[order]
    if key == "name":
        known[C.MUNICIPIO] = F.col("_k1")
        del carried[C.MUNICIPIO]
    else:
        has_code = F.coalesce(F.col(C.CODIGO) != "", F.lit(False))
        carried[C.CODIGO], carried[C.MUNICIPIO] = F.when(~has_code, F.col(C.CODIGO)), F.when(has_code, F.col(C.MUNICIPIO))
        known[C.CODIGO] = F.coalesce("_k1", f"_first.{C.CODIGO}")
        known[C.MUNICIPIO] = F.coalesce("_k2", f"_first.{C.MUNICIPIO}")
    grouped = rows.groupBy(*dealt, *merge_key(key)).agg(
        F.min(F.when(at.isNotNull(), F.struct(at.alias("_order"), *[v.alias(c) for c, v in carried.items()]))).alias("_first"),
        F.min_by(F.col(C.QTD), F.when(F.col(C.QTD) > 0, at)).alias("_qpos"),
        F.min_by(F.col(C.VALOR), F.when(F.col(C.VALOR) > 0, at)).alias("_vpos"),
    )
    first_q = F.coalesce(F.col(f"_first.{C.QTD}"), F.lit(0))
    first_v = F.coalesce(F.col(f"_first.{C.VALOR}"), F.lit(0))
    types = dict(rows.dtypes)
    known[C.QTD] = F.when(first_q != 0, first_q).otherwise(F.coalesce(F.col("_qpos"), F.lit(0))).cast(types[C.QTD])
    known[C.VALOR] = F.when(first_v != 0, first_v).otherwise(F.coalesce(F.col("_vpos"), F.lit(0))).cast(types[C.VALOR])
    return grouped.select(*[known.get(c, F.col(f"_first.{c}")).alias(c) for c in rows.columns])


def merging_tasks(rows: DataFrame, n_rows: int) -> int:
    """How many tasks merge ``n_rows`` rows in memory."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // TASK_ROWS)


def group_of(who: Column, tasks: int) -> Column:
    """The group within its month of a municipality, told by code or name."""
    return F.pmod(F.xxhash64(who), F.lit(max(GROUPS, tasks // 4)))


def deal_rows(rows: DataFrame, n_rows: int, key: str = "code", months_apart: bool = True) -> DataFrame:
    """Bring the rows of each municipality and month to one of the tasks that
    share ``n_rows`` rows, and name their group in ``GROUP``.  Without
    ``months_apart``, all months of a municipality go to one task."""
    tasks = merging_tasks(rows, n_rows)
    who = F.col(C.MUNICIPIO) if key == "name" else F.coalesce(C.blank_to_null(C.CODIGO), C.MUNICIPIO)
    group = group_of(who, tasks) if months_apart else F.xxhash64(who)
    # Neighbouring rows differ in few columns.  With these side by side, the rest compresses to almost nothing.
    changing = [c for c in (C.ID, C.QTD, C.VALOR) if c in rows.columns]
    steady = [c for c in rows.columns if c not in (*changing, C.SUBGRUPO)]
    packed = rows.select(*changing, group.alias(GROUP), *steady, C.SUBGRUPO)
    return packed.repartition(tasks, *([C.PERIODO] if months_apart else []), GROUP).select(*rows.columns, GROUP)


def merge_stored(rows: DataFrame, order: str = C.ID, key: str = "code") -> DataFrame:
    """:func:`merge_measures` for a stored table of any size."""
    return merge_measures(deal_rows(rows, rows.count(), key), order, key, dealt_by=GROUP).drop(GROUP)


def dedup_keep_first(rows: DataFrame, order: Column | str = C.ID, key: str = "code") -> DataFrame:
    """Keep the first-loaded row per key, unchanged (no values merged).

    With ``order`` naming a unique id column, the first id per key comes from
    a hash aggregate and the rows are kept by a semi-join on that id, so no
    whole row travels through the aggregation.  There are about as many such
    ids as rows, so they are joined by sorting and never sent to one machine.
    Otherwise the first row is taken with ``min_by``.
    """
    if isinstance(order, str):
        firsts = rows.groupBy(*merge_key(key)).agg(F.min(F.col(order)).alias(order)).select(order)
        return rows.join(firsts.hint("merge"), order, "left_semi")
    columns = rows.columns
    grouped = rows.withColumn("_order", order).groupBy(*merge_key(key)).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("_order")).alias("_first")
    )
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in columns])
