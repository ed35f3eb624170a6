"""Spelling variants against brute force, on made-up words with made-up misspellings."""

import random
import re
from collections import Counter

from painel.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    root = {}
    for w in counts:
        root[w] = w
        while root[w] in form:
            root[w] = form[root[w]]
    return sorted((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root[w]) for w, n in counts.items())


def misspelt(r, word):
    at, letter = r.randrange(len(word)), r.choice("abcdefghijklmnopqrstuvwxyzéÉß")
    return r.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def test_matches_brute_force(spark):
    r = random.Random(2)
    words = ["".join(r.choice("aeinrstßéÄ") for _ in range(r.randint(5, 9))) for _ in range(30)] + ["aaaaaa", "aaaaaaa", "abcdefgh", "hgfedcba"]
    every = Counter({w: 600 for w in words})
    for times in (100, 20, 5, 5):
        for w in list(every):
            every[misspelt(r, w)] += times
    several = [w if r.random() < 0.7 else w.upper() if w.isascii() else w for w, n in every.items() for _ in range(n)]
    r.shuffle(several)
    texts = [" 1,".join(several[i : i + 500]) for i in range(0, len(several), 500)] + [None, "", "12 ñ", "x" * 300_000]
    found = spelling.spelling_variants(spark.createDataFrame([(t, "clash") for t in texts], "text string, word string"))
    found = sorted(tuple(row[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for row in found.collect())
    assert found == by_brute_force(texts)
    assert any(row[5] not in (row[0], row[3]) for row in found)


def test_texts_without_frequent_words(spark):
    docs = spark.createDataFrame([("letter",), (None,)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.where("false")).count() == 0
