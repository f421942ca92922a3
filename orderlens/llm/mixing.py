"""Mix sources to target weights by repeating or dropping whole documents at random.

A source's mean repetition rate is its target share of the output over its share of the input.  Each
document draws its number of copies from the Poisson distribution with that mean, by inverting the
distribution at a point in (0, 1) that a seeded hash of the document fixes; so a rerun, a lost executor or
another cluster gives the same copies.  All copies are then shuffled globally.  Everything stays in
Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.small_tables import broadcast_if_small


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Each source's ``steps``: P(X <= 0), P(X <= 1), ... of a Poisson variable with its rate, to where the rest is below 1e-17.

    Terms are summed from their logarithms, so large rates don't underflow.  A source without any character but with
    a rate has the one step 0, which every draw passes: its documents stay as they are.
    """
    last = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 25).cast("int")
    order = Window.partitionBy("source").orderBy("k")
    factor = F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log(F.col("rate") / F.col("k")))
    drawn = rates.where("rate > 0 AND chars > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    steps = drawn.withColumn("term", F.exp(F.sum(factor).over(order))).withColumn("step", F.sum("term").over(order))
    return steps.groupBy("source").agg(F.array_sort(F.collect_list("step")).alias("steps")).unionByName(
        rates.where("rate > 0 AND chars = 0").select("source", F.array(F.lit(0.0)).alias("steps")))


def source_rates(docs: DataFrame, flatten: float = 0.5, weights: DataFrame | None = None,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each source's size in characters, target share and mean repetition rate.

    ``weights`` (columns source, weight) gives the targets; a source that it doesn't name gets none.
    Without it a source's weight is its size to the power ``flatten``: 1 keeps the mixture as it is, 0
    makes all sources equal.  The output has about as many characters as the input.  Documents without a
    source form a source of their own.  A source without any character has no share, and the rate 1 unless
    ``weights`` gives it none.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(float(flatten))))
    else:
        targets = weights.groupBy(F.col("source").alias("target")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = (sizes.join(targets, F.col("source").eqNullSafe(F.col("target")), "left")
                   .select("source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    written = F.when(F.col("chars") > 0, F.col("weight"))
    totals = weighed.agg(F.struct(F.sum("chars").alias("chars"), F.sum(written).alias("weight"))).scalar()
    share = F.coalesce(F.try_divide(written, totals["weight"]), F.lit(0.0))
    kept = F.lit(1.0) if weights is None else F.when(F.col("weight") > 0, 1.0).otherwise(0.0)
    rate = F.when(F.col("chars") > 0, share * totals["chars"] / F.col("chars")).otherwise(kept)
    return weighed.select("source", "chars", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, flatten: float = 0.5, weights: DataFrame | None = None, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                copy_col: str | None = "copy") -> DataFrame:
    """All columns of ``docs``, each document as many times as it drew, in random order.

    ``copy_col`` numbers a document's copies from 0 (None: no such column; a column of that name in
    ``docs`` is replaced).  Null ids, texts and sources are values like any other.  Equal rows draw equal
    numbers.  An empty table gives no rows.
    """
    rates = broadcast_if_small(poisson_steps(source_rates(docs, flatten, weights, source_col, text_col)))
    # A document's columns travel in one struct, so that none can clash with those added here.
    rows = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c != copy_col)).alias("doc"), F.col(source_col).alias("doc_source"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    # 52 bits of the hash, in the middle of their interval: never 0 and never 1
    point = (F.shiftrightunsigned("draw", 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
    repeated = (
        rows.withColumn("point", point)
        .join(rates, F.col("doc_source").eqNullSafe(F.col("source")))
        .withColumn("copies", F.size(F.filter("steps", lambda step: step < F.col("point"))))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col("doc")[id_col], F.col("copy"), F.length(F.col("doc")[text_col]))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*", *([] if copy_col is None else [F.col("copy").alias(copy_col)]))
