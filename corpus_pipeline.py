"""A training corpus from raw documents, in five steps.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet in a shared folder and reads it again
for the next one.  All stages but the last return the columns of ``documents``,
whatever else these are called.

A null text counts as an empty one throughout, an empty table gives an empty
result, and repeated rows are near duplicates of which one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm import mixing, queries, repeats, simhash, toxicity
from painel.session import stage

#: Bytes from which a repeated passage goes, so that passages of some 50 words do,
#: and of the strings that tell where to look for them.
PASSAGE, GRAM = 250, 80


def _set_aside(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` makes of ``docs``, whose own columns named like those that
    it adds are renamed for that time."""
    names = {c: f"_given_{c}" for c in added if c in docs.columns}
    return step(docs.withColumnsRenamed(names)).drop(*added).withColumnsRenamed({v: k for k, v in names.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents whose expected severity marks them as toxic.  The
    model learns from the labelled ones among the documents."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes differ in 3 bits or fewer."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without passages of ``PASSAGE`` bytes or more that occur twice.  What is
    left of a character that is cut through goes too, as do documents of which
    nothing is left.  Texts without such a passage, null ones included, stay
    as they are."""

    def cut(given: DataFrame) -> DataFrame:
        found = repeats.remove_repeats(given, PASSAGE, GRAM, whole_characters=True)
        found = found.where("n_removed = 0 or octet_length(kept) > 0")
        text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
        return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))

    return _set_aside(docs, ["kept", "n_removed", "n_spans"], cut)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, shuffled."""
    return _set_aside(docs, ["copy"], mixing.mix_sources)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokenized documents' pieces and their places in training sequences."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, folder), "corpus")
    return docs
