"""Phrases that occur often, and those whose words belong together.

The texts are scanned in shards, over and over (dynamic itemset counting).
Words are counted from the start.  As soon as both phrases that a longer one
consists of (without its last word, without its first) have reached the threshold, the longer
one is counted too, from the next shard on, until every shard was scanned once
since then.  So long phrases needn't wait until all shorter ones are done.

While scanning, phrases are counted in numbered slots, by their hash.  That
bounds what tasks must know of earlier scans, which is the scan at which each
slot reached the threshold.  Phrases that share a slot can only be counted in
vain, never be missed.  A last scan counts the phrases of full slots by their
words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir, stage
from .memory import small_batches
from .spelling import lower_ascii

SHARDS = 4
#: Slots for the phrases of each length.  A byte each is sent to every executor;
#: with fewer than a tenth as many as there are words, most pairs are counted in vain.
SLOTS = 1 << 24
#: Slots whose counts travel together.
BLOCK = 1 << 17
#: The scan of slots that haven't reached the threshold.
NEVER = 255
#: Scores are whole numbers, this many to 2.
SCALE = 2_000_000
BREAK = "\n"


def tokens(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang`` and the ``text`` as words with A-Z in lower case, separated by
    single spaces, with a line feed as a word of its own where a piece ends."""
    text = F.concat(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), F.lit(BREAK))
    pieces = F.regexp_replace(text, r"[.,;:!?\x0A-\x0D]", f" {BREAK} ")
    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.trim(F.regexp_replace(pieces, "[ \t]+", " ")).alias("text"))


class _Words:
    """The words of a batch in one row, with hashes of the phrases that start at each."""

    def __init__(self, batch: pa.RecordBatch):
        lists = pc.split_pattern(batch["text"], " ")
        words = lists.flatten().dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        self.langs, self.words = langs.dictionary.to_pylist(), words.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), pc.list_value_length(lists).to_numpy())
        self.word = words.indices.to_numpy().astype(np.int64)
        known = lambda some: np.fromiter(map(xxhash.xxh64_intdigest, some), np.uint64, len(some))
        self.hashes = known(self.words)[self.word] + known(self.langs)[self.lang]
        self.whole = self.word != (self.words.index(BREAK) if BREAK in self.words else -1)

    def phrases(self, longest: int, since: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the phrases both of whose parts have full slots:
        where they start, their slots, and the first scan that counts them.
        ``since`` is the scan at which each slot filled up."""
        at = np.flatnonzero(self.whole)
        mixed, start = self.hashes[at], np.zeros(len(at), np.int16)
        size = len(since) // longest
        for length in range(1, longest + 1):
            slots = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
            slots = (slots % np.uint64(size)).astype(np.int64) + (length - 1) * size
            yield length, at, slots, start
            if length < longest:
                scans = since[slots].astype(np.int16)
                full = np.flatnonzero(scans != NEVER)
                both = np.flatnonzero(at[full[1:]] == at[full[:-1]] + 1)
                first, second = full[both], full[both + 1]
                # A slot may have been filled by other phrases, before the parts of this one were known.
                start = np.maximum(np.maximum(scans[first], scans[second]) + 1, np.maximum(start[first], start[second]))
                mixed = mixed[first] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at[first] + length]
                at = at[first]


def frequent_phrases(docs: DataFrame, longest: int = 4, fewest: int = 30, text_col: str = "text", lang_col: str = "lang",
                     slots: int = SLOTS) -> DataFrame:
    """``lang``, ``phrase`` (its words joined by spaces), its number of
    ``words`` and how often it occurs (``f``), for phrases of up to ``longest``
    words that occur at least ``fewest`` times in their language.  One row per
    language with 0 words and an empty phrase holds the count of all words."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "phrases")
    dealt = tokens(small_batches(docs), text_col, lang_col).withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int"))
    dealt.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    texts = spark.read.schema(dealt.schema).parquet(path)

    reached = np.full(longest * slots, NEVER, np.uint8)
    counts = np.zeros(longest * slots, np.min_scalar_type(2 * fewest))
    scan = last = 0
    while scan < last + SHARDS:
        shard, scan = texts.where(F.col("shard") == scan % SHARDS), scan + 1
        for row in _count_slots(shard, reached, scan - 1, longest, fewest).collect():
            block = slice(row["at"], row["at"] + BLOCK)
            _add(counts[block], row["counts"], fewest)
            new = (counts[block] == fewest) & (reached[block] == NEVER)
            reached[block][new] = scan - 1
            # The longest phrases are part of no other.
            if row["at"] < (longest - 1) * slots and new.any():
                last = scan
    return _count_words(texts, reached, longest, fewest)


def _add(counts: np.ndarray, block: bytes, fewest: int) -> None:
    """Add a compressed block to ``counts``; more than ``fewest`` needn't be told apart."""
    np.minimum(counts + np.frombuffer(zlib.decompress(block), counts.dtype), fewest, out=counts)


def _count_slots(texts: DataFrame, reached: np.ndarray, scan: int, longest: int, fewest: int) -> DataFrame:
    """How many phrases due in this scan fall into each slot, but no more than
    ``fewest``: compressed blocks of ``counts`` and the slot ``at`` which each starts.
    All blocks together have a size that the texts don't change."""
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(reached, 1))
    size, kind = len(reached), np.min_scalar_type(2 * fewest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count() -> None:
            slots, n = np.unique(np.concatenate(some), return_counts=True)
            counts[slots] = np.minimum(counts[slots] + n, fewest)
            some.clear()

        since, counts, some = np.frombuffer(zlib.decompress(shared.value), np.uint8), np.zeros(size, kind), []
        for batch in batches:
            for _, _, slots, start in _Words(batch).phrases(longest, since):
                some.append(slots[(start <= scan) & (scan < start + SHARDS)])
            if sum(map(len, some)) > 1 << 21:
                count()
        if some:
            count()
        for at in range(0, size, BLOCK):
            if counts[at : at + BLOCK].any():
                yield pa.RecordBatch.from_pydict({"at": [at], "counts": [zlib.compress(counts[at : at + BLOCK].tobytes(), 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, counts = None, np.zeros(BLOCK, kind)
        for batch in batches:
            for start, block in zip(batch["at"], batch["counts"]):
                if start != at:
                    if at is not None:
                        yield pd.DataFrame({"at": [at], "counts": [zlib.compress(counts.tobytes(), 1)]})
                    at, counts = start, np.zeros(min(BLOCK, size - start), kind)
                _add(counts, block, fewest)
        if at is not None:
            yield pd.DataFrame({"at": [at], "counts": [zlib.compress(counts.tobytes(), 1)]})

    blocks = texts.select("lang", "text").mapInArrow(run, "at long, counts binary")
    merged = stage(blocks.repartition("at").sortWithinPartitions("at").mapInPandas(merge, "at long, counts binary"), "phrases")
    shared.destroy()
    return merged


def _count_words(texts: DataFrame, reached: np.ndarray, longest: int, fewest: int) -> DataFrame:
    """The frequent phrases, of which each has a full slot, and all words together."""
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(reached, 1))

    def rows(langs: pa.Array, phrases: pa.Array, length: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"lang": langs, "phrase": phrases, "words": np.full(len(n), length), "n": n})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            given = _Words(batch)
            langs, words = pa.array(given.langs), pa.array(given.words)
            totals = np.bincount(given.lang[given.whole], minlength=len(langs))
            yield rows(langs, pa.array([""] * len(langs)), 0, totals)
            for length, at, slots, _ in given.phrases(longest, since):
                at = at[since[slots] != NEVER]
                # Numbers the distinct phrases, one more word at a time.
                number = given.lang[at].astype(np.int64)
                for i in range(length):
                    number = np.unique(number, return_inverse=True)[1] * len(words) + given.word[at + i]
                _, first, n = np.unique(number, return_index=True, return_counts=True)
                parts = [words.take(pa.array(given.word[at[first] + i])) for i in range(length)]
                yield rows(langs.take(pa.array(given.lang[at[first]])), pc.binary_join_element_wise(*parts, " "), length, n)

    found = texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, words long, n long")
    found = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f"))
    found = stage(found.where((F.col("f") >= fewest) | (F.col("words") == 0)), "phrases")
    shared.destroy()
    return found


def score_cuts(phrases: DataFrame) -> DataFrame:
    """The worst cut of each phrase of two or more words: ``l`` and ``r``, how
    often its first and its last part occur, and the ``score``, which is ``SCALE`` times
    ``f`` by their sum, rounded down.  Of equal scores the first cut counts."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", part(F.lit(1), F.col("k").cast("int")).alias("_first"), part((F.col("k") + 1).cast("int"), (F.col("words") - F.col("k")).cast("int")).alias("_last"))
    counted = lambda lang, phrase, f: phrases.where("words > 0").select(F.col("lang").alias(lang), F.col("phrase").alias(phrase), F.col("f").alias(f))
    cuts = cuts.join(counted("_l1", "_p1", "l"), (F.col("lang") == F.col("_l1")) & (F.col("_first") == F.col("_p1")))
    cuts = cuts.join(counted("_l2", "_p2", "r"), (F.col("lang") == F.col("_l2")) & (F.col("_last") == F.col("_p2")))
    # Whole numbers of up to 38 digits, as the product may not fit into a long.
    score = F.expr(f"cast({SCALE} as decimal(12, 0)) * cast(f as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "f").agg(worst).select("lang", "phrase", "words", "f", "cut.l", "cut.r", "cut.score")


def inside_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang`` and ``phrase`` of those that a longer one contains which occurs
    at least ``percent`` % as often."""
    words = F.split("phrase", " ")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words").cast("int") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words").cast("int") - n + 1), lambda start: F.array_join(F.slice(words, start, n), " "))))
    inner = phrases.where("words > 2").select(F.col("lang").alias("_lang"), F.explode(spans).alias("_inner"), F.col("f").alias("_f"))
    inner = inner.groupBy("_lang", "_inner").agg(F.max("_f").alias("_f"))
    often = F.col("_f").cast("decimal(20, 0)") * 100 >= F.col("f").cast("decimal(20, 0)") * percent
    return phrases.join(inner, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_inner")) & often).select("lang", "phrase")


def collocations(docs: DataFrame, longest: int = 4, fewest: int = 30, percent: int = 80, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang", slots: int = SLOTS) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most
    often for how often they occur at all.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, ``l``,
    ``r`` and ``score`` of its worst cut (see ``score_cuts``) and the language's number ``n`` of words.
    Phrases have 2 to ``longest`` words, don't cross punctuation or line ends, and occur
    ``fewest`` times.  Those that mostly occur inside a longer one
    (``percent`` %) are left out.  Equal scores go by count, then by phrase.

    A null text counts as empty and a null language as ``und``; repeated rows
    count as often as they occur, other columns are ignored, and texts without phrases, like
    empty tables, give an empty result.
    """
    phrases = frequent_phrases(docs, longest, fewest, text_col, lang_col, slots)
    scored = score_cuts(phrases).join(inside_longer(phrases, percent), ["lang", "phrase"], "left_anti")
    order = [F.col("score").desc(), F.col("f").desc(), F.col("phrase")]
    # Each language is first cut down in parts, so that none is sorted in one task.
    for part in ([F.pmod(F.xxhash64("phrase"), F.lit(64))], []):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", F.col("f").alias("n"))
    return scored.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", F.col("score").cast("long").alias("score"))
