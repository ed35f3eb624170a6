"""Mixing sources to target weights by Poisson replication.

A document of a source that should make up the share w of the mixture and has
the share s of the corpus is wanted w / s times on average.  Its number of
copies is drawn from the Poisson distribution with that mean: a hash of the
seed and the document's id, read as a number from 0 to 1, is looked up in the
distribution's cumulative sums.  So every copy count depends on the document
alone, and reruns and lost executors repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

SEED = 42
#: Weight of a source by default: its share of the text to this power, so small sources are seen more often.
TEMPERATURE = 0.7


def source_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often each source's documents are wanted: ``source`` and ``rate``.

    ``weights`` has the columns ``source`` and ``weight``; sources that it
    lacks, or gives null or a weight of 0 or less, are wanted 0 times.
    Without ``weights`` a source weighs its share of the characters to the
    power ``TEMPERATURE``.  The mixture has ``epochs`` times the corpus's
    characters on average.  Documents without a source are a source of their
    own, named null, as are null weights' rows.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.greatest(F.coalesce(F.length(text_col), F.lit(0)), F.lit(1)).cast("double")).alias("size"))
    if weights is None:
        known = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERATURE)))
    else:
        given = weights.groupBy(F.col("source").alias("_s")).agg(F.sum(F.greatest("weight", F.lit(0.0)).cast("double")).alias("weight"))
        known = sizes.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna(0.0, ["weight"])
    total = known.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.lit(float(epochs)) * F.try_divide("weight", "all_weight") * F.col("all_size") / F.col("size")
    return known.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def cumulative_poisson(rates: DataFrame) -> DataFrame:
    """``rates`` with ``sums``: P(count <= k) for k = 0, 1, ... up to where the
    rest is below any hash's resolution.  Terms are added in logarithms, so
    large rates don't underflow."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    log_power = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.log("rate"))
    chance = F.coalesce(F.exp(log_power - F.col("rate") - log_factorial), F.lit(0.0))
    terms = terms.select("source", "k", chance.alias("p")).withColumn("sum", F.sum("p").over(upto))
    return terms.groupBy("source").agg(F.sort_array(F.collect_list("sum")).alias("sums"))


def unit_hash(*columns: Column | str) -> Column:
    """A number from 0 (included) to 1 from the columns' hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = SEED,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixture: every document as often as drawn, in an order that is
    random over the whole table.

    Returns the columns of ``docs`` and ``copy`` (from 0); a column of that
    name is replaced.  Rows that share an id, repeated rows among them, get the
    same count each.  Null and empty texts count as one character.  An empty
    table gives an empty result.
    """
    kept = [c for c in docs.columns if c != "copy"]
    sums = stage(cumulative_poisson(source_rates(docs, weights, epochs, source_col, text_col)), "mixing")
    sums = sums.select(F.col("source").alias("_source"), F.col("sums").alias("_sums"))
    drawn = docs.select(*kept, unit_hash(F.lit(seed), F.col(id_col)).alias("_u"))
    drawn = drawn.join(sums, F.col(source_col).eqNullSafe(F.col("_source")))
    count = F.size(F.filter("_sums", lambda s: s <= F.col("_u")))
    copies = drawn.withColumn("_n", count).where("_n > 0").select(*kept, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("copy"))
    return copies.orderBy(F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("copy")), id_col, "copy")
