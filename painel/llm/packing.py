"""Packing tokenized documents into sequences of a fixed length.

Which pieces share a sequence depends on their lengths only, and there are at
most ``capacity`` different lengths.  So the packing is solved on the counts
per length, however many documents there are, and the solution is dealt out to
the pieces by their rank among the pieces of equal length:

1. Dominance reduction (Martello and Toth): a set of pieces that is at least as
   good as any other set holding its largest piece is fixed for good.
2. What remains is packed by best fit, longest first: every piece goes to the
   fullest sequence that still has room for it.
"""

from __future__ import annotations

import bisect
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import stage
from .memory import release_unused, small_batches

CAPACITY = 2048
#: Words, and words without case and marks, whose ids a worker keeps; rarer ones beyond that are encoded anew.
KEPT_WORDS, KEPT_STEMS = 600_000, 900_000
#: Marks that a tokenizer never joins to the letters before them.
MARKS = ".,!?;:%$#*&|"


class _Words:
    """Ids of words by one tokenizer, as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        self.tokenizer, self.kept, self.stems = Tokenizer.from_file(path), {}, {}
        suffix = self.tokenizer.model.end_of_word_suffix
        ids = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(ids.values()) + 1, bool)
        self.ends[[i for word, i in ids.items() if suffix and word.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  The tokenizer drops white space and never
        joins what it separates, so texts are encoded word by word."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.kept))
        parts = list(map(_stem, new))
        stems = list(set(chain.from_iterable(parts)).difference(self.stems))
        self.stems.update(zip(stems, self._encode_words(stems)))
        self.kept.update(zip(new, (self.stems[stem] + self.stems[tail] for stem, tail in parts)))
        codes = [b"".join(map(self.kept.__getitem__, words)) for words in split]
        for kept, added, most in ((self.kept, new, KEPT_WORDS), (self.stems, stems, KEPT_STEMS)):
            if len(kept) > most:
                for word in added:
                    del kept[word]
        return codes

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Plain words are encoded together, which is
        faster, and parted where a token ends a word."""
        plain, codes = [w for w in words if w.isalpha()], {}
        for at in range(0, len(plain), 2000):
            part = plain[at : at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) == len(part):
                codes.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        rest = [w for w in words if w not in codes]
        codes.update(zip(rest, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        return [codes[w] for w in words]


def _stem(word: str) -> tuple[str, str]:
    """A word in lower case and the marks after it, where the tokenizer, which
    ignores case, would part the two as well."""
    stem = word.rstrip(MARKS)
    if not stem[-1:].isalpha() or "\u03a3" in stem:  # a capital sigma's lower case depends on its place
        return word, ""
    lower = stem.lower()
    return word if lower == word else lower, word[len(stem) :]


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' token ids, cut into pieces of at most ``capacity``.

    ``tokenizer_file`` is a ``tokenizers`` file whose pre-tokenizer splits at
    white space and drops it.  Each document ends with ``end_id``; a null or
    empty text is that id alone.  Only documents longer than ``capacity`` are
    cut, into full pieces and a rest.  Repeated rows give repeated pieces, and
    columns other than the two named are left out.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (binary, little-endian unsigned
    32-bit integers).
    """
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        words = _words(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                docs, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                rows = []
                for doc, ids in zip(docs, words.encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        taken = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc, piece, start, len(taken) // 4, taken))
                kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    given = small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return given.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def reduce_dominated(counts: dict[int, int], capacity: int) -> tuple[list[tuple[list[int], int]], dict[int, int]]:
    """Fix sequences that some best packing is sure to hold.

    For a piece of length w and the longest other piece v that fits beside it,
    the pair is fixed where v fills the sequence exactly, or where no two
    pieces fit beside w: any other filling could be exchanged for v without
    loss.  A piece beside which nothing fits is fixed alone.  Returns the fixed
    fillings with how often each occurs, and the counts that remain.
    """
    left = {w: n for w, n in counts.items() if n}
    sizes, fixed, again = sorted(left), [], True

    def take(lengths: list[int], times: int) -> None:
        fixed.append((lengths, times))
        for w in lengths:
            left[w] -= times
            if not left[w]:
                del left[w]
                sizes.remove(w)

    while again:
        again = False
        for w in sizes[::-1]:
            while w in left:
                room = capacity - w
                near = bisect.bisect_right(sizes, room) - 1
                if near >= 0 and sizes[near] == w and left[w] == 1:
                    near -= 1
                if near < 0:
                    take([w], left[w])
                    again = True
                    break
                v, own = sizes[near], {w: 1}
                smallest = [s for s in sizes[:3] for _ in range(min(2, left[s] - own.get(s, 0)))][:2]
                if v != room and len(smallest) == 2 and sum(smallest) <= room:
                    break
                times = left[w] // 2 if v == w else min(left[w], left[v])
                take([w, v], times)
                again = True
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best fit, longest first, on counts per length: fillings with how often
    each occurs.  Equal pieces are placed together, as one by one they would
    end up in the same sequences."""
    open_: dict[int, list[tuple[list[int], int]]] = {}
    rooms: list[int] = []

    def keep(filling: list[int], times: int) -> None:
        room = capacity - sum(filling)
        if room not in open_:
            open_[room] = []
            bisect.insort(rooms, room)
        open_[room].append((filling, times))

    for w in sorted(counts, reverse=True):
        n = counts[w]
        while n:
            at = bisect.bisect_left(rooms, w)
            if at < len(rooms):
                room = rooms[at]
                filling, times = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                    rooms.pop(at)
            else:
                room, filling, times = capacity, [], n
            each = min(room // w, n)
            used = min(times, n // each)
            keep(filling + [w] * each, used)
            n -= used * each
            if filling and times > used:
                keep(filling, times - used)
    return [x for group in open_.values() for x in group]


def places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, first
    sequence, offset), sorted.  The piece of that length with rank r lies in
    sequence ``first sequence + r - first rank``."""
    fixed, left = reduce_dominated(counts, capacity)
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in fixed + best_fit(left, capacity):
        offset = 0
        for w in filling:
            rows.append((w, ranks.get(w, 0), sequence, offset))
            ranks[w] = ranks.get(w, 0) + times
            offset += w
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its place there.

    Every row is one piece of 1 to ``capacity`` tokens; repeated rows are
    pieces of their own.  The pieces of a sequence leave no gap.  ``pieces`` is
    read twice and must return the same rows each time, as stored tables do.
    An empty table gives an empty result; columns named like the two new ones
    are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Pieces of a common length are ranked in groups, whose first ranks are sums of counts.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.select(*kept, F.pmod(F.xxhash64(*kept), F.lit(groups)).alias("_group"))
    sizes = grouped.groupBy(F.col(length_col).alias("_length"), F.col("_group").alias("_of")).agg(F.count("*").alias("_n"))
    sizes = stage(sizes, "packing")
    counts = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 0 < w <= capacity for w in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    table = places(counts, capacity)
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_length", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    ranked = grouped.withColumn("_rank", F.row_number().over(Window.partitionBy(length_col, "_group").orderBy(*kept)) - 1)
    ranked = ranked.join(first, (F.col(length_col) == F.col("_length")) & (F.col("_group") == F.col("_of")))
    keys = table[:, 0] << 44 | table[:, 1]

    def look_up(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        _words.cache_clear()  # these workers encoded the texts and still hold their words
        w, r = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        row = table[np.searchsorted(keys, w << 44 | r, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + r - row[:, 1], "offset": row[:, 3]})

    find = F.pandas_udf(look_up, "sequence_id long, offset long")
    placed = ranked.select(*kept, find(F.col(length_col), F.col("_first") + F.col("_rank")).alias("_place"))
    return placed.select(*kept, "_place.sequence_id", "_place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (binary) and ``length``.
    Each gathers at most ``capacity`` ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = placed.groupBy("sequence_id").agg(parts.alias("_parts"), F.sum("length").alias("length"))
    empty = F.to_binary(F.lit(""), F.lit("hex"))
    ids = F.aggregate("_parts", empty, lambda acc, x: F.concat(acc, x["ids"]))
    return joined.select("sequence_id", ids.alias("ids"), "length")
