"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``radius`` bits are linked.  To meet, two
fingerprints are cut into ``radius + 2`` fields, of which at least two must
agree, and are dealt to one bucket for every pair of fields.  Within a bucket
the fingerprints are stored as bit planes, so one machine word holds one bit of
64 of them.  A fingerprint is compared with all of them at once: each plane of
differing bits is added into bitwise counters with a saved carry, and words
whose 64 distances all exceed the radius are abandoned on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .components import connected_components
from .memory import small_batches

RADIUS = 3
SHINGLE = 3
#: Fingerprints of a bucket that one task compares at a time.
BLOCK = 2048
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text: A-Z in lower case, words between
    ASCII white space, all runs of ``shingle`` words (a shorter text is one
    run), each hashed with XXH64 and seed 42.  A bit is set if it is set in
    over half the hashes.  Without words it is 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and each document's ``fingerprint`` (long); null texts
    count as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]})

    kind = docs.schema[id_col].dataType.simpleString()
    given = small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return given.mapInPandas(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def within_radius(values: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Which of n fingerprints (unsigned) are near each other: row i holds one
    bit per fingerprint, set where it differs from number i in at most
    ``radius`` bits."""
    n = len(values)
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    asked = np.where(bits[:n].T, ALL, np.uint64(0))
    there = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)
    near = np.zeros((n, words), dtype=np.uint64)
    # The counters start so that they run over once a distance exceeds the radius.
    width = (radius + 1).bit_length() if radius & (radius + 1) else radius.bit_length()
    start = (1 << width) - 1 - radius
    for first in range(0, n, 256):
        q, w = (x.ravel() for x in np.indices((min(256, n - first), words)))
        q += first
        counters = [np.full(len(q), ALL if start >> i & 1 else 0, dtype=np.uint64) for i in range(width)]
        over = np.zeros(len(q), dtype=np.uint64)
        for b in range(64):
            carry = planes[b, w] ^ asked[b, q]
            for i in range(width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            over |= carry
            if b % 8 == 7:
                alive = over != ALL
                if not alive.all():
                    q, w, over = q[alive], w[alive], over[alive]
                    counters = [c[alive] for c in counters]
        near[q, w] = ~over & there[w]
    return near


def _groups(near: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group."""
    n = len(near)
    root = np.full(n, -1, dtype=np.int64)
    for i in range(n):
        if root[i] >= 0:
            continue
        found = new = near[i]
        while new.any():
            rows = np.flatnonzero(np.unpackbits(new.view(np.uint8), bitorder="little")[:n])
            reached = found | np.bitwise_or.reduce(near[rows], axis=0)
            new, found = reached & ~found, reached
        root[np.unpackbits(found.view(np.uint8), bitorder="little")[:n].astype(bool)] = i
    return root


def near_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values in the one long
    column of ``values`` that lie within ``radius`` bits of each other, through
    others where need be.  A bucket yields fewer links than it has members.

    Buckets of over ``BLOCK`` values are cut into blocks, and every two blocks
    of a bucket meet in a task of their own.
    """
    fields = np.array_split(np.arange(64), radius + 2)
    masks = [int(np.bitwise_or.reduce(np.int64(1) << np.concatenate(two).astype(np.int64))) for two in combinations(fields, 2)]
    v = F.col("v")
    keys = F.posexplode(F.array(*[v.bitwiseAND(F.lit(m)) for m in masks])).alias("band", "key")
    dealt = values.toDF("v").select("v", keys)
    sizes = dealt.groupBy(F.col("band").alias("_band"), F.col("key").alias("_key")).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = dealt.join(stage(sizes, "simhash"), (F.col("band") == F.col("_band")) & (F.col("key") == F.col("_key")))
    own = F.pmod(F.xxhash64("v"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    met = met.select("v", "band", "key", own.alias("own"), other.alias("other"))
    met = met.select("v", F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: np.ndarray) -> pd.DataFrame:
            found = np.unique(rows)
            root = _groups(within_radius(found.view(np.uint64), radius))
            linked = root != np.arange(len(root))
            return pd.DataFrame({"a": found[linked], "b": found[root[linked]]})

        # Rows come sorted by task, so whole buckets are gathered until they fill a block.
        rest, tasks = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            rest, tasks = np.append(rest, batch["v"].to_numpy()), np.append(tasks, batch["task"].to_numpy())
            ends = np.flatnonzero(tasks[1:] != tasks[:-1]) + 1
            start = 0
            for i, end in enumerate(ends):
                following = ends[i + 1] if i + 1 < len(ends) else len(tasks)
                if following - start > BLOCK:
                    yield links(rest[start:end])
                    start = end
            rest, tasks = rest[start:], tasks[start:]
        if len(rest):
            yield links(rest)

    return met.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its ``fingerprint`` (long) and its
    ``component_id``, the smallest id that links of at most ``radius`` bits
    reach from it, its own included.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as they occur, rows that share an id
    share a component, and columns other than the two named are left out.
    """
    marks = stage(fingerprints(docs, shingle, id_col, text_col), "simhash")
    firsts = stage(marks.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "simhash")
    links = near_links(firsts.select("fingerprint"), radius)
    by_value = lambda name: firsts.select(F.col("fingerprint").alias(name), F.col("first").alias(f"{name}_id"))
    links = links.join(by_value("a"), "a").join(by_value("b"), "b").select("a_id", "b_id")
    shared = marks.join(firsts, "fingerprint").where(F.col(id_col) != F.col("first")).select(id_col, "first")
    repeated = shared.groupBy(id_col).agg(F.min("first").alias("x"), F.max("first").alias("y")).where("x != y").select("x", "y")
    groups = connected_components(links.unionByName(repeated.toDF("a_id", "b_id")))
    joined = firsts.join(groups, F.col("first") == F.col("node"), "left")
    joined = stage(joined.select("fingerprint", F.coalesce("component", "first").alias("component_id")), "simhash")
    return marks.join(joined, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with
    the smallest id, and one row of those that share this id."""
    found = near_duplicates(docs, radius, shingle, id_col, text_col)
    kept = found.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
