"""Removing long passages that occur more than once, by a run-length index.

Every string of ``SPAN`` bytes that also starts somewhere else is removed,
wherever its copies lie.  Three steps keep the work local:

1. Each document is cut into segments at anchors.  The anchor of a string is
   the least hash of the ``GRAM``-byte strings in it, so equal strings have
   equal anchors wherever they occur, and only segments with a common anchor
   can share a string.  Equal segments are told by their digests alone.
2. Of the segments that share an anchor, one of each kind goes into an index:
   the sorted suffixes, and the Burrows-Wheeler transform, which is the byte
   before each of them.  Where that byte repeats from one suffix to the next,
   their common length follows from the two suffixes one byte earlier.  So only
   the ends of runs of equal bytes are sampled: there, the common length of
   neighbouring suffixes is measured.  Streaming through a segment from sample
   to sample gives the longest match of every position.
3. Matches of at least ``SPAN`` bytes are marked and cut out of the documents.

An anchor with more than ``INDEXED`` kinds of segments isn't gathered into one
index: its strings are counted by their hashes instead, which any number of
tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .memory import release_unused, small_batches

SPAN, GRAM = 400, 128
INDEXED = 2_000
#: Suffixes that one index holds, unless a single anchor has more.
SUFFIXES = 30_000
#: Bytes of a document that are cut into segments at a time.
PART = 8 << 20


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes at every position, from hashes of shorter strings."""
    h, k = data.astype(np.uint64) + np.uint64(1), 1
    while k < gram:
        step = min(k, gram - k)
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ h[step:] * np.uint64(0xC2B2AE3D27D4EB4F)
        h ^= h >> np.uint64(31)
        k += step
    return h * np.uint64(0xBF58476D1CE4E5B9)


def segments(text: bytes, span: int = SPAN, gram: int = GRAM) -> Iterator[tuple[int, int, int]]:
    """The segments of a text: start, end and anchor.  Each covers all strings
    of ``span`` bytes around one occurrence of an anchor."""
    width = span - gram + 1
    for first in range(0, max(0, len(text) - span + 1), PART):
        data = np.frombuffer(text, np.uint8, min(PART + span - 1, len(text) - first), first)
        hashes = _gram_hashes(data, gram)
        # The position in the low bits makes the first of equal hashes the least.
        keyed = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
        rows = np.append(keyed, np.full(-len(keyed) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
        rising = np.minimum.accumulate(rows, axis=1).ravel()
        falling = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = len(data) - span + 1
        anchor = (np.minimum(falling[:strings], rising[width - 1 : width - 1 + strings]) & np.uint64(2**24 - 1)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        ends = np.append(starts[1:], strings) + span - 1
        yield from zip((starts + first).tolist(), (ends + first).tolist(), hashes[anchor[starts]].view(np.int64).tolist())


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) if differ.any() else n


def repeated_in(parts: list[bytes], span: int = SPAN) -> list[list[tuple[int, int]]]:
    """For each part, the stretches covered by strings of ``span`` bytes that
    start more than once in all parts together."""
    text = b"".join(parts)
    ends = np.cumsum([len(p) for p in parts])
    begins = ends - [len(p) for p in parts]
    counts = np.maximum(ends - begins - span + 1, 0)
    owner = np.repeat(np.arange(len(parts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[owner] + place
    suffixes = sorted(((text[p:e], i) for i, (p, e) in enumerate(zip(at.tolist(), ends[owner].tolist()))))
    order = np.fromiter(map(itemgetter(1), suffixes), np.int64, len(suffixes))
    # The transform; the first suffix of a part has no byte before it and so ends a run.
    before = np.where(place[order] > 0, np.frombuffer(text, np.uint8)[at[order] - 1].astype(int), -1)
    run_ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
    reach = at.copy()
    for i in run_ends.tolist():
        (a, x), (b, y) = suffixes[i], suffixes[i + 1]
        if a[span - 1] == b[span - 1] and a[:span] == b[:span]:
            common = _common(a, b)
            reach[x], reach[y] = max(reach[x], at[x] + common), max(reach[y], at[y] + common)
    # One byte further on, a match is one byte shorter, so the farthest end met so far holds.
    reach = np.maximum.accumulate(reach)
    found: list[list[tuple[int, int]]] = [[] for _ in parts]
    for i in np.flatnonzero(reach - at >= span).tolist():
        own, start = found[owner[i]], int(place[i])
        if own and own[-1][1] >= start:
            own[-1] = own[-1][0], start + span
        else:
            own.append((start, start + span))
    return found


def _slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The batches in smaller ones, as each document gives many rows."""
    release_unused()
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


SPANS = "array<struct<start:int,end:int>>"


def row_key(id_col: str, text_col: str) -> Column:
    """Tells apart documents that share an id or have none; equal rows share a key."""
    return F.xxhash64(id_col, F.coalesce(text_col, F.lit("")))


def repeated_spans(docs: DataFrame, span: int = SPAN, gram: int = GRAM, indexed: int = INDEXED,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stretches of each document to remove: the id column, ``row``
    (``row_key`` of the document) and ``spans`` (array of start and end in
    bytes, which may overlap).  Documents without any are left out."""
    kind = docs.schema[id_col].dataType.simpleString()
    given = small_batches(docs).select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            rows: dict[tuple, list[int]] = {}
            for doc, row, text in zip(batch["id"], batch["row"], batch["text"]):
                data = text.encode()
                for start, end, anchor in segments(data, span, gram):
                    key = doc, row, anchor, xxhash.xxh3_64_intdigest(data[start:end]) - 2**63, end - start
                    rows.setdefault(key, []).append(start)
            yield pd.DataFrame([(*k, v) for k, v in rows.items()], columns=["id", "row", "anchor", "digest", "size", "starts"])

    found = stage(given.mapInPandas(cut, f"id {kind}, row long, anchor long, digest long, size int, starts array<int>"), "repeats")
    example = F.min(F.struct("row", F.element_at("starts", 1).alias("start"), "size")).alias("example")
    kinds = stage(found.groupBy("anchor", "digest").agg(F.sum(F.size("starts")).alias("n"), example), "repeats")
    shared = kinds.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("kinds")).where("kinds > 1")
    several = kinds.join(stage(shared, "repeats"), F.col("anchor") == F.col("_anchor"))

    # One segment of each kind is fetched from its document, as text or as hashes of its strings.
    wanted = several.select(F.col("example.row").alias("_row"), F.struct("anchor", "digest", "example.start", "example.size", (F.col("kinds") > indexed).alias("counted")).alias("w"))
    wanted = stage(wanted.groupBy("_row").agg(F.collect_list("w").alias("wanted")), "repeats")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            rows = []
            for text, some in zip(batch["text"], batch["wanted"]):
                data = text.encode()
                for w in some:
                    part, hashes = data[w["start"] : w["start"] + w["size"]], None
                    if w["counted"]:
                        part, hashes = None, _gram_hashes(np.frombuffer(part, np.uint8), span).view(np.int64)
                    rows.append((w["anchor"], w["digest"], part, hashes))
            yield pd.DataFrame(rows, columns=["anchor", "digest", "part", "hashes"])

    parts = given.join(wanted, F.col("row") == F.col("_row")).select("text", "wanted").mapInPandas(fetch, "anchor long, digest long, part binary, hashes array<long>")
    parts = stage(parts, "repeats")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result(rows: list[tuple]) -> pd.DataFrame:
            spans = repeated_in([r[2] for r in rows], span)
            return pd.DataFrame([(a, d, [{"start": x, "end": y} for x, y in s]) for (a, d, _), s in zip(rows, spans) if s], columns=["anchor", "digest", "spans"])

        release_unused()
        rows, suffixes = [], 0
        for batch in batches:
            for row in zip(batch["anchor"], batch["digest"], batch["part"]):
                if suffixes > SUFFIXES and row[0] != rows[-1][0]:
                    yield result(rows)
                    rows, suffixes = [], 0
                rows.append(row)
                suffixes += len(row[2]) - span + 1
        if rows:
            yield result(rows)

    sorted_parts = parts.where("part is not null").select("anchor", "digest", "part").repartition("anchor").sortWithinPartitions("anchor")
    matched = sorted_parts.mapInPandas(index, f"anchor long, digest long, spans {SPANS}")
    strings = parts.where("part is null").select("anchor", "digest", F.posexplode("hashes").alias("start", "hash"))
    often = stage(strings.groupBy(F.col("hash").alias("_hash")).agg(F.count("*").alias("n")).where("n > 1").select("_hash"), "repeats")
    counted = strings.join(often, F.col("hash") == F.col("_hash")).groupBy("anchor", "digest").agg(
        F.collect_list(F.struct("start", (F.col("start") + span).alias("end"))).alias("spans"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("example.size").alias("end")))
    repeated = kinds.where("n > 1").select("anchor", "digest", whole.alias("spans"))
    alone = kinds.where("n = 1").select("anchor", "digest")
    partly = matched.unionByName(counted).join(alone, ["anchor", "digest"], "left_semi")
    marked = stage(repeated.unionByName(partly), "repeats").withColumnsRenamed({"anchor": "_anchor", "digest": "_digest"})

    moved = F.flatten(F.transform("starts", lambda s: F.transform("spans", lambda x: F.struct((x["start"] + s).alias("start"), (x["end"] + s).alias("end")))))
    hits = found.join(marked, (F.col("anchor") == F.col("_anchor")) & (F.col("digest") == F.col("_digest"))).select("id", "row", moved.alias("spans"))
    return hits.groupBy(F.col("id").alias(id_col), "row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, span: int = SPAN, gram: int = GRAM, indexed: int = INDEXED,
                   id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` without the bytes of every string of ``span`` bytes (of UTF-8)
    that also starts elsewhere in the table, the same document included.

    Strings are judged on the texts as given and never cross documents.  Adds
    ``kept`` (binary), ``n_removed`` and ``n_spans`` (stretches removed), which
    replace columns of these names; the text column stays as it is.  Null
    texts count as empty, and texts shorter than ``span`` bytes stay whole.
    Repeated rows repeat each other's text; an empty table gives an empty result.
    With ``whole_characters``, ``kept`` also lacks what is left of characters
    that were cut through, and so is valid UTF-8; the counts stay the same.
    """
    kept = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    spans = stage(repeated_spans(docs, span, gram, indexed, id_col, text_col), "repeats")

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, some in zip(texts, found):
                data, out, at, removed, count = text.encode(), [], 0, 0, 0
                end = -1
                for start, stop in sorted((x["start"], x["end"]) for x in some) if some is not None else ():
                    if start > end:
                        out.append(data[at:start])
                        count, removed, end = count + 1, removed + stop - start, stop
                    elif stop > end:
                        removed, end = removed + stop - end, stop
                    at = end
                out.append(data[at:])
                if whole_characters and count:
                    # Only the ends of a stretch can hold parts of characters.
                    out = [part.decode(errors="ignore").encode() for part in out]
                rows.append((b"".join(out), removed, count))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    cut.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    run = F.pandas_udf(cut, "kept binary, n_removed long, n_spans long")
    spans = spans.select(F.col(id_col).alias("_id"), F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, (row_key(id_col, text_col) == F.col("_row")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    return joined.select(*kept, run(F.coalesce(text_col, F.lit("")), "_spans").alias("_cut")).select(*kept, "_cut.*")
