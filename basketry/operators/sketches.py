"""Approximate answers with bounded error, for sizing and monitoring.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-partition sketches merge in the final aggregate; quantiles use
``percentile_approx`` (a mergeable quantile summary). Heavy hitters are
counted exactly: the per-product tally is a partial aggregate whose size is
bounded by the catalog, so it is as cheap as a sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.insights import basket_sizes


def approx_distinct_buyers_per_product(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``product_id, approx_buyers``: HyperLogLog estimate of distinct buyers per product."""
    return (history.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers")))


def approx_distinct_pairs(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``approx_pairs``, the estimated number of distinct (user, product) pairs."""
    pair = F.struct("user_id", "product_id")
    return (history.where(F.col("product_id").isNotNull())
            .agg(F.approx_count_distinct(pair, rsd).cast("double").alias("approx_pairs")))


def approx_top_products(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the non-NULL history lines, with their line counts."""
    per = (history.where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    total = per.agg(F.sum("n")).head()[0] or 0
    return (per.where(F.col("n") >= F.lit(share * total))
            .select("product_id", F.col("n").cast("double").alias("approx_lines")))


def basket_size_quantiles(orders: DataFrame, lines: DataFrame,
                          probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``p, basket_size`` over prior orders with at least one line (rank error 1/accuracy)."""
    sizes = (basket_sizes(orders.where(F.col("eval_set") == "prior"), lines)
             .where(F.col("basket_size") > 0))
    q = sizes.agg(F.percentile_approx("basket_size", list(probabilities), accuracy).alias("q"))
    return (q.select(F.posexplode("q").alias("i", "basket_size"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]),
                                 F.col("i") + 1).alias("p"),
                    F.col("basket_size").cast("bigint").alias("basket_size")))
