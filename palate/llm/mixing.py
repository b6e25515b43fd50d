"""Mixing sources to target weights.

Words are totalled per source, each source gets a target, and target / size is
its repetition rate.  A document appears floor(rate) times, plus once more with
the fraction as probability, drawn from a hash of its id: reruns agree, and
no document is ever taken more than ``max_repeats`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.tables import read_table, saved, word_count
from palate.operators.rank import rank_by

WEIGHTS = (5.0, 2.0, 1.0)


def source_sizes(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``source, source_size, weight`` per source of ``sized`` (source, size).  Weights
    repeat over the sources in code-point order, null last."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_by(totals, [F.asc_nulls_last("source")], name="place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")
    return ranked.select("source", "source_size", F.element_at(cycle, turn).alias("weight"))


def add_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target``: the total size shared by weight.  A target above ``max_repeats``
    times its source's size stops there, and the excess goes to the others by weight,
    until none is above.  Each pass is one small aggregation over the sources."""
    cap = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, capped = None, -1
    while True:
        full = F.lit(False) if unit is None else cap <= F.lit(unit) * F.col("weight")
        state = sources.agg(
            F.sum(F.when(full, 1).otherwise(0)).alias("capped"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if (state["capped"] or 0) == capped or not state["open"]:
            break
        capped, unit = state["capped"], (total - state["taken"]) / state["open"]
    return sources.withColumn("target", F.least(cap, F.lit(unit or 0.0) * F.col("weight")))


def copies(key: Column, target: Column, source_size: Column, seed: int = 0) -> Column:
    """How often the document with ``key`` appears; 0 in a source without words."""
    rate = F.when(source_size > 0, target / source_size).otherwise(0.0)
    draw = F.pmod(F.xxhash64(key, F.lit(f"mix {seed}")), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("bigint")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` per row of ``docs``
    (doc_id, source, text).  Null texts have size 0; a null source is a source."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = saved(add_targets(source_sizes(sized, weights), max_repeats), "mix-targets")
    joined = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
    return joined.select(
        "d.doc_id", "d.source", "d.size", "t.source_size", "t.target",
        copies(F.col("d.doc_id"), F.col("t.target"), F.col("t.source_size"), seed).alias("copies"),
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: every column of ``docs``, each row as often as the mix takes it."""
    sized = saved(docs.select("source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = saved(add_targets(source_sizes(sized, weights), max_repeats), "mix-targets")
    rates = targets.select(F.col("source").alias("_source"), "target", "source_size")
    taken = copies(F.col("d.doc_id"), F.col("r.target"), F.col("r.source_size"), seed)
    joined = docs.alias("d").join(rates.alias("r"), F.expr("d.source <=> r._source"))
    repeats = F.explode(F.array_repeat(F.lit(0), taken.cast("int")))
    return joined.select(F.struct("d.*").alias("doc"), repeats).select("doc.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, against its source's target."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
