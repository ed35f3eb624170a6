"""Toxicity grading: held-out accuracy, ordered grades, odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from painel.llm import toxicity as tox

# Made-up insults and filler words.
BAD, WORSE = ["blarg", "snork"], ["vrelkish", "drozzle"]


def texts(n, seed=0):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        grade = r.choice([0, 0, 0, 1, 2])
        words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 6))) for _ in range(r.randint(20, 80))]
        for _ in range(3 if grade else 0):
            words.insert(r.randint(0, len(words)), r.choice(BAD if grade == 1 else WORSE).title() + r.choice(["", "s", "!"]))
        rows.append((i, " ".join(words), grade))
    return rows


def test_expected_severity_follows_held_out_grades(spark):
    rows = texts(900)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(5000, None, None), (5001, "", None)], "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows[:600]] + [(1, None), (7777, 1)], "doc_id long, toxic int")
    model = tox.train(docs, labels)
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 2
    found = {r["doc_id"]: r for r in tox.grade_toxicity(docs, model).collect()}
    assert len(found) == len(rows) + 2 and not found[5000]["toxic"] and not found[5001]["toxic"]
    right = [round(found[i]["severity"]) == g for i, _, g in rows[600:]]
    assert sum(right) >= 0.95 * len(right)
    kept = {r["doc_id"] for r in tox.drop_toxic(docs, model).collect()}
    assert kept == {i for i, r in found.items() if not r["toxic"]}


def test_two_labels_give_graded_severity(spark):
    rows = texts(600, seed=1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g > 0)) for i, _, g in rows[:400]], "doc_id long, toxic int")
    found = {r["doc_id"]: r["toxic"] for r in tox.grade_toxicity(docs, tox.train(docs, labels)).collect()}
    assert sum(found[i] == (g > 0) for i, _, g in rows[400:]) >= 0.97 * 200


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "snork"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert tox.drop_toxic(docs, tox.train(docs, labels)).count() == 2
    assert tox.drop_toxic(docs.limit(0), tox.train(docs.limit(0), labels)).count() == 0


def test_a_harmless_word_shares_no_feature_with_an_insult():
    # Both words are made up; their hashes agree in the first 20 bits.
    assert not set(tox.word_features("sapomin")) & set(tox.word_features("blarg"))


def test_a_model_learns_from_eight_thousand_labelled_documents(spark):
    ids = [r["id"] for r in spark.range(8000).orderBy(F.xxhash64("id")).collect()]
    docs = spark.createDataFrame([(i, "lovely day" if at < 6000 else "snork day") for at, i in enumerate(ids)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(at >= 6000)) for at, i in enumerate(ids)], "doc_id long, toxic int")
    model = tox.train(docs, labels)
    severe, harmless = model.expected(np.array([model.score("snork day"), model.score("lovely day")]))
    assert severe >= tox.TOXIC_FROM > harmless
