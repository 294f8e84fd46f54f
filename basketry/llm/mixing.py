"""Mixing sources to target weights by repeating and thinning whole documents.

The words of each source are summed, its target follows from its weight, and
target over size is the rate at which its documents repeat. A document is taken
``floor(rate)`` times, and once more when a hash of its id falls below the
fraction left over. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.sizing import broadcast_if_small

from .text import WORD

#: Sources beyond this many are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def n_words(text: str = "text") -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed) -> Column:
    """A number in [0, 1) that depends on the document's id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / F.lit(float(1 << 53))


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seeds: int = 32) -> DataFrame:
    """``source, source_size, target, whole, part, seed``: how often each source's documents repeat.

    ``sizes`` holds ``doc_id, source, size``. Sources in code-point order, NULL last,
    take the weights in turn and share ``share`` times all words. A target stops
    at ``most`` times its source's words; what it leaves is shared out again by
    weight. A source without words has target 0. Of ``seeds`` hash seeds, each source
    takes the one whose extra copies add up closest to what it needs: chance alone
    would leave a source with a few long documents far from its target.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    total = total.select("*", turn.alias("turn"), weight.alias("weight"),
                         (F.col("source_size") * most).alias("cap"))
    # Sources reach their caps in this order as the level, words per unit of weight, rises.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - full) / rest
    total = total.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    target = F.least(F.coalesce(F.max("level").over(every), F.lit(float("inf"))) * F.col("weight"), "cap")
    total = total.withColumn("target", target)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = total.select(F.col("source").alias("of"), "source_size", "target",
                        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    plan = broadcast_if_small(plan, BROADCAST_SOURCES)
    extra = [F.sum(F.when(_draw(F.lit(k)) < F.col("part"), F.col("size")).otherwise(0)) for k in range(seeds)]
    tried = (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
             .groupBy("source", "source_size", "target", "whole", "part").agg(F.array(*extra).alias("extra")))
    miss = F.transform("extra", lambda x, k: F.struct(
        F.abs(x - F.col("part") * F.col("source_size")).alias("miss"), k.alias("seed")))
    return tried.select("source", "source_size", "target", "whole", "part",
                        F.array_min(miss)["seed"].alias("seed"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc, plan, copies``: each document, its source's plan and how often the mix takes it."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.col("source").alias("of"))
    plan = broadcast_if_small(plan.select(F.struct("*").alias("plan")), BROADCAST_SOURCES)
    more = (_draw(F.col("plan.seed")) < F.col("plan.part")).cast("long")
    return (rows.join(plan, F.col("of").eqNullSafe(F.col("plan.source")))
            .select("doc", "plan", (F.col("plan.whole") + more).alias("copies")))


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns."""
    return (with_copies(docs, plan).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*"))
