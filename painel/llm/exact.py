"""Exact duplicates, found by an exchange of compressed fingerprints.

To compare texts byte by byte, equal ones must meet, but most texts have no
equal.  So fingerprints travel first:

1. Every task sorts the fingerprints of its rows and sends each owner (a range
   of fingerprints) those in its range, as Golomb-coded gaps.
2. An owner merges what it receives and answers each message with a bitmap of
   the fingerprints that occur more than once.
3. Only texts with such a fingerprint are suspects.  They are grouped by their
   bytes, copies first within each task, so a very large group stays cheap.

A fingerprint is the beginning of a 64-bit hash, ``SLACK`` bits longer than it
takes to number all rows: about one text in a thousand is suspected in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

SLACK = 10
#: Rows that one message sums up at most, and fingerprints that one owner merges on average.
MESSAGE, OWNED = 1 << 19, 1 << 20
#: Groups of at least this share of all rows, of which there are few, are looked up apart from the others.
HOT_SHARE = 0.001


def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Golomb codes (divisor 2**shift) of the gaps between rising values: all
    quotients in unary, each ended by a 0, then from a new byte on the rests."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.ones(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 0
    rests = gaps[:, None] >> np.arange(shift) & 1
    return np.packbits(unary).tobytes() + np.packbits(rests.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes, count: int, shift: int) -> np.ndarray:
    """The ``count`` values of a code."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits == 0)[:count]
    start = -(-(ends[-1] + 1) // 8) * 8 if count else 0
    rests = bits[start : start + count * shift].reshape(count, shift).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << shift) + (rests << np.arange(shift)).sum(axis=1))


def repeated_fingerprints(hashes: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """The fingerprints that occur more than once among ``rows`` hashes (the
    one long column of ``hashes``), and their number of bits."""
    bits = min(62, rows.bit_length() + SLACK)
    owners = 1 << max(0, (rows // OWNED).bit_length())
    width = (1 << bits) // owners

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def messages(parts: list[np.ndarray], number: int) -> pd.DataFrame:
            found, counts = np.unique(np.concatenate(parts).view(np.uint64) >> np.uint64(64 - bits), return_counts=True)
            found = found.astype(np.int64)
            out = []
            for start, end in zip(*_runs(found // width)):
                own, owner = found[start:end], int(found[start] // width)
                shift = max(0, (width // len(own)).bit_length() - 1)
                again = np.packbits(counts[start:end] > 1).tobytes()
                out.append((number, owner, len(own), shift, golomb_encode(own - owner * width, shift), again))
            return pd.DataFrame(out, columns=["message", "owner", "count", "shift", "code", "again"])

        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            parts.append(batch["hash"].to_numpy())
            size += len(batch)
            if size >= MESSAGE:
                yield messages(parts, number)
                number, parts, size = number + 1, [], 0
        if size:
            yield messages(parts, number)

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        values = [golomb_decode(*m) for m in zip(sent["code"], sent["count"], sent["shift"])]
        again = [np.unpackbits(np.frombuffer(a, np.uint8), count=n).astype(bool) for a, n in zip(sent["again"], sent["count"])]
        found, where, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        twice = counts > 1
        twice[where[np.concatenate(again)]] = True
        replies = np.split(twice[where], np.cumsum(sent["count"])[:-1])
        return pd.DataFrame({"_message": sent["message"], "_owner": sent["owner"], "reply": [np.packbits(r).tobytes() for r in replies]})

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, count, shift, code, reply in zip(*(batch[c] for c in ("owner", "count", "shift", "code", "reply"))):
                marked = np.unpackbits(np.frombuffer(reply, np.uint8), count=count).astype(bool)
                yield pd.DataFrame({"fingerprint": golomb_decode(code, count, shift)[marked] + owner * width})

    sent = stage(hashes.toDF("hash").mapInPandas(send, "message long, owner long, count int, shift int, code binary, again binary"), "exact")
    replies = sent.groupBy("owner").applyInPandas(answer, "_message long, _owner long, reply binary")
    answered = sent.join(replies, (F.col("message") == F.col("_message")) & (F.col("owner") == F.col("_owner")))
    return answered.mapInPandas(suspects, "fingerprint long").distinct(), bits


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Where runs of equal values start and end."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [0, *edges.tolist()], [*edges.tolist(), len(values)]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: list[Column] | None = None,
                     hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: its id, the ``keep_id`` of the document that
    stays of those with the same text, which is the largest id, the
    ``group_size`` in rows and whether the document is ``kept``.

    Texts are equal if all their bytes are; null texts count as empty.  Rows
    that share text and id get the same answer.  Null ids stay only where a
    text has no other.  An empty table gives an empty result.  Of the other
    columns only ``carried`` ones are returned, which may be computed from them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = stage(docs.select(F.col(id_col).alias("_id"), hashed(text).alias("_hash"), *(carried or [])), "exact")
    rows = marks.count()
    repeated, bits = repeated_fingerprints(marks.select("_hash"), rows)
    repeated = stage(repeated, "exact")

    fingerprint = F.shiftrightunsigned("hash", 64 - bits)
    texts = docs.select(F.col(id_col).alias("id"), hashed(text).alias("hash"), text.alias("text")).withColumn("fingerprint", fingerprint)
    groups = texts.join(repeated, "fingerprint", "left_semi").groupBy("hash", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stage(groups.drop("text"), "exact")
    by_hash = groups.groupBy("hash").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    by_hash = stage(by_hash.where("texts > 1 or group_size > 1"), "exact")

    result = _look_up(marks, by_hash.where("texts = 1").drop("texts"), rows)
    clashes = by_hash.where("texts > 1").select("hash")
    if not clashes.isEmpty():
        # Different texts with equal hashes find their groups by the texts themselves.
        result = result.join(clashes, F.col("_hash") == F.col("hash"), "left_anti")
        own = docs.select(F.col(id_col).alias("_id"), hashed(text).alias("_hash"), *(carried or []), text.alias("_text"))
        own = own.join(clashes, F.col("_hash") == F.col("hash"), "left_semi")
        same = own.groupBy(F.col("_text").alias("text")).agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
        result = result.unionByName(own.join(same, F.col("_text") == F.col("text")).drop("_text", "text"))
    kept = F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return result.select(F.col("_id").alias(id_col), "keep_id", "group_size", kept, *[c for c in marks.columns if c not in ("_id", "_hash")])


def _look_up(marks: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """``marks`` with the group of their hash; those without one are alone."""
    hot = F.col("group_size") >= max(2, rows * HOT_SHARE)
    largest = F.broadcast(groups.where(hot))
    same = F.col("_hash") == F.col("hash")
    others = marks.join(largest, same, "left_anti").join(groups.where(~hot), same, "left")
    alone = F.col("hash").isNull()
    others = others.withColumn("keep_id", F.when(alone, F.col("_id")).otherwise(F.col("keep_id")))
    others = others.withColumn("group_size", F.coalesce("group_size", F.lit(1)))
    return marks.join(largest, same).unionByName(others).drop("hash")
