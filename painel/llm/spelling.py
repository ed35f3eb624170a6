"""Groups of spelling variants: frequent words one edit apart.

Words are near each other if one inserted, deleted or replaced character turns
one into the other.  As multisets of letters, such words differ in at most two
places.  So that only equal keys have to be joined, letters are dealt to five
classes, and the classes partitioned and enumerated:

* Three classes form one part, two the other.  Of two differences, either none
  lies in the second part, or at most one lies in the first.
* In the first case the whole second part is equal; in the second, two of the
  first part's three classes are.  That makes four signatures.

Many words share the letters of a signature.  An edit also leaves the first or
the last half of a word as it is, so each signature is joined with a half.
What meets is verified by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

#: What counts as a word's letters: A-Z, a-z and U+00C0 to U+00FF.
RUN = "[A-Za-zÀ-ÿ]+"
#: The letter classes whose letters make up each signature.
SIGNATURES = [(2, 4), (2, 0), (4, 0), (1, 3)]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def count_words(texts: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """``word`` and ``n`` of each word (a maximal run of letters) with at least
    ``shortest`` characters and ``fewest`` occurrences."""
    words = texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(RUN), 0)).alias("word"))
    words = words.select(lower_ascii(F.col("word")).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _keys(words: DataFrame, shorter: Column) -> DataFrame:
    """``words`` once per signature and half, with a hash of them as ``key``.
    ``shorter`` is the length of the shorter word of the pairs to find."""
    letters = F.array_sort(F.split("word", ""))
    class_of = lambda letter: F.pmod(F.ascii(letter), F.lit(5))
    made = words.select("*", shorter.alias("_m"), F.array(*[F.array_join(F.filter(letters, lambda x: class_of(x) == c), "") for c in range(5)]).alias("_c"))
    half = F.floor(F.col("_m") / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.right("word", half)]
    keys = [F.xxhash64(F.lit(i), F.lit(j), "_m", F.get("_c", F.lit(a)), F.get("_c", F.lit(b)), part)
            for i, (a, b) in enumerate(SIGNATURES) for j, part in enumerate(halves)]
    return made.select("word", "n", F.explode(F.array(*keys)).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words in both directions: ``word``, ``near`` and the
    ``near_n`` of the latter.  ``words`` holds distinct words and their ``n``."""
    length = F.length("word")
    own = _keys(words, length)
    longer = own.unionByName(_keys(words, length - 1))
    met = own.join(longer.toDF("near", "near_n", "key"), "key")
    met = met.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    there, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select(F.explode(F.array(there, back)).alias("p")).select("p.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and its ``root``, the last word reached from it, for the pairs
    ``word`` and ``form``.  The steps taken at a time double in every round."""
    roots = stage(forms.toDF("word", "root"), "spelling")
    while True:
        onward = roots.toDF("_word", "_root")
        if roots.join(onward, F.col("root") == F.col("_word"), "left_semi").isEmpty():
            return roots
        further = roots.join(onward, F.col("root") == F.col("_word"), "left")
        roots = stage(further.select("word", F.coalesce("_root", "root").alias("root")), "spelling")


def spelling_variants(texts: DataFrame, text_col: str = "text", shortest: int = 6, fewest: int = 5, factor: int = 5) -> DataFrame:
    """One row per frequent word: ``word``, its ``n`` occurrences, the number
    ``n_near`` of near words, the usual ``form`` with its ``form_n``, and the
    ``root`` reached by going from form to form.

    A word's form is the most frequent near word, if that is at least
    ``factor`` (over 1) times as frequent; of equally frequent ones the first in
    code-point order.  Without one, ``form`` and ``form_n`` are null and the word is its
    own root.  Null and empty texts hold no words, repeated rows count as often
    as they occur, other columns are ignored, and an empty table gives an empty
    result.
    """
    words = stage(count_words(texts, text_col, shortest, fewest), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy(F.col("word").alias("_near_of")).agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= factor * F.col("n")
    found = words.join(near, F.col("word") == F.col("_near_of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"))
    found = stage(found, "spelling")
    roots = follow_forms(found.where("form is not null").select("word", "form")).toDF("_word", "root")
    joined = found.join(roots, F.col("word") == F.col("_word"), "left").drop("_word")
    return joined.withColumn("root", F.coalesce("root", "word"))
