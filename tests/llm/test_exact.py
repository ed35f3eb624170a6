"""Exact duplicates against brute force, and the codes of the fingerprint exchange."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from painel.llm import exact

DOCS = "doc_id long, text string, keep_id string, hash string"


def by_brute_force(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    stays = {t: max((d for d in docs if d is not None), default=None) for t, docs in groups.items()}
    return sorted((str(d), str(stays[t or ""]), len(groups[t or ""]), d == stays[t or ""]) for d, t in rows)


@pytest.mark.parametrize("shift", [0, 1, 5, 13])
def test_golomb_codes_round_trip(shift):
    r = np.random.default_rng(1)
    for n in (0, 1, 7, 1000):
        values = np.sort(r.integers(0, 1 << 20, n))
        assert exact.golomb_decode(exact.golomb_encode(values, shift), n, shift).tolist() == values.tolist()


def texts(seed):
    r = random.Random(seed)
    base = ["", None, " ", "a", "A", "a ", "é", "é", "x" * 200_000, "x" * 199_999 + "y", "\x00", "a\x00"]
    base += [f"text {i}" for i in range(150)]
    return [(i, r.choice(base)) for i in range(400)] + [(1000 + i, "very often") for i in range(300)]


@pytest.mark.parametrize("hashed, owned", [(F.xxhash64, 1 << 20), (F.xxhash64, 16), (lambda t: F.xxhash64(F.length(t)), 64)])
def test_matches_brute_force(spark, monkeypatch, hashed, owned):
    # The last hash is equal for all texts of one length, so many groups clash.
    monkeypatch.setattr(exact, "OWNED", owned)
    monkeypatch.setattr(exact, "HOT_SHARE", 0.1)
    rows = texts(3) + [(5000, "twice"), (5000, "twice"), (None, "twice"), (None, "no id"), (7, "other text of 7")]
    docs = spark.createDataFrame([(*r, "clash", None) for r in rows], DOCS).repartition(5)
    found = exact.exact_duplicates(docs, carried=[F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")], hashed=hashed).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in found) == by_brute_force(rows)
    digests = sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows)
    assert sorted(r["digest"] for r in found) == digests


def test_tables_without_rows_or_duplicates(spark):
    docs = spark.createDataFrame([(i, f"t{i}", None, None) for i in range(5)], DOCS)
    assert exact.exact_duplicates(docs.where("false")).count() == 0
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_duplicates(docs).collect()} == {(i, i, 1, True) for i in range(5)}
