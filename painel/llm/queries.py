"""One query per operator, each over a folder's whole table.

``query(spark, folder)`` reads ``<folder>/<table>.parquet`` and runs the
operator with the parameters used in production.  Where an operator returns
texts or token ids, the query returns digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ann, collocations, exact, html_text, mixing, packing, repeats, simhash, topk, toxicity, warc

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default that of the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removing every passage of 400 bytes that occurs twice:
    bytes before, bytes and stretches removed, digest of what is kept."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near duplicates that it is in."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of the pages hold, as read back from them."""
    found = warc.round_trip(_table(spark, folder, "pages"))
    ids = [F.col(c).cast("long").alias(a) for c, a in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return found.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    return toxicity.grade_toxicity(docs, toxicity.train(docs, _table(spark, folder, "labels")))


def _every_20th(vectors: DataFrame) -> DataFrame:
    return vectors.where("vec_id % 20 = 0")


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest whole-number inner product, for every 20th vector."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k(vectors, _every_20th(vectors))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the tokenized documents lies in sequences of 2048 tokens."""
    return pack(_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """The packing of any table with the columns doc_id and text."""
    pieces = packing.token_pieces(docs, tokenizer_file())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place_pieces(packing.stage(pieces, "packing"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector."""
    vectors = _table(spark, folder, "embeddings")
    return ann.nearest(vectors, _every_20th(vectors))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, replicated to the sources' target weights and shuffled."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, the one that stays, and a digest of the text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact.exact_duplicates(_table(spark, folder, "documents"), carried=[digest])


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
