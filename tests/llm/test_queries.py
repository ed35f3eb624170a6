"""Columns and digests that the queries derive from their operators, on made-up documents."""

import hashlib
import os

import pytest

from painel.llm import queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    shared = "".join(f"{i:04d}" for i in range(120))
    texts = ["start " + shared, shared + " end", "alone", "alone", None, "good day " * 40]
    path = str(tmp_path_factory.mktemp("documents"))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    return path


def test_repeated_passages(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()}
    assert found[0] == (486, 480, 1, sha("start ")) and found[1] == (484, 480, 1, sha(" end"))
    assert found[2] == (5, 0, 0, sha("alone")) and found[4] == (0, 0, 0, sha(""))


def test_exact_duplicates(spark, folder):
    found = queries.exact_duplicate_documents(spark, folder)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows[2] == (3, 2, False, sha("alone")) and rows[3] == (3, 2, True, sha("alone")) and rows[4] == (4, 1, True, sha(""))


def test_collocations(spark, folder):
    found = [tuple(r) for r in queries.leading_collocations(spark, folder).collect()]
    # Of 80 alternating words.  Cut in the middle, both halves of the first phrase occur 40 times;
    # "day" (40) and "good day good" (39) are the worst cut of the second.  Shorter phrases lie inside them.
    assert found == [("en", 1, "good day good day", 39, 40, 40, 86, 975000), ("en", 2, "day good day good", 38, 40, 39, 86, 962025)]
