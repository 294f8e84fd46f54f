"""What users buy one after another: frequent sequences of products in later and later orders.

A user follows ``a, b`` if their first order with a comes before their last one with b, so
pairs need two numbers per user and product. For a third product, each user's suffix is
projected behind the earliest b that follows a: c counts if its last order lies behind that.
A sequence cannot be frequent unless all its parts are, so each step looks only at what the
steps before have left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.sizing import broadcast_if_small
from basketry.operators.baskets import SMALL_ROWS
from basketry.operators.history import HISTORY_SQL


def product_purchase_sequences(history: DataFrame, min_support: float = 0.05) -> DataFrame:
    """``products, users, support`` of sequences of two or three products, each in a later order.

    At least ``min_support`` of the users with history follow each one; a user counts once. A product may
    repeat; products of one order do not follow each other.
    """
    place = F.dense_rank().over(Window.partitionBy("user_id").orderBy("order_number", "order_id"))
    bought = (history.where(F.col("product_id").isNotNull())
              .select("user_id", "product_id", place.alias("place")).distinct().checkpoint())
    users = bought.select("user_id").distinct().count()
    enough = F.col("users") >= F.lit(min_support * users - 1e-9)
    buyers = bought.groupBy("product_id").agg(F.count_distinct("user_id").alias("users")).where(enough)
    bought = bought.join(broadcast_if_small(buyers.select("product_id"), SMALL_ROWS), "product_id", "left_semi").checkpoint()
    spans = bought.groupBy("user_id", "product_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    first = spans.select("user_id", F.col("product_id").alias("a"), "first")
    last = lambda name: spans.select("user_id", F.col("product_id").alias(name), "last")
    pairs = (first.join(last("b"), "user_id").where(F.col("first") < F.col("last"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("users")).where(enough).checkpoint())
    frequent = lambda *names: broadcast_if_small(pairs.select(*[F.col(c).alias(n) for c, n in zip("ab", names, strict=True)]), SMALL_ROWS)
    behind = (first.join(bought.select("user_id", F.col("product_id").alias("b"), "place"), "user_id").where(F.col("first") < F.col("place"))
              .join(frequent("a", "b"), ["a", "b"], "left_semi")
              .groupBy("user_id", "a", "b").agg(F.min("place").alias("reached")))
    triples = (behind.join(last("c"), "user_id").where(F.col("reached") < F.col("last"))
               .join(frequent("b", "c"), ["b", "c"], "left_semi").join(frequent("a", "c"), ["a", "c"], "left_semi")
               .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("users")).where(enough))
    return (pairs.select(F.array("a", "b").alias("products"), "users")
            .unionByName(triples.select(F.array("a", "b", "c").alias("products"), "users"))
            .withColumn("support", F.col("users") / F.lit(float(users))))


PRODUCT_PURCHASE_SEQUENCES_SQL = f"""
WITH history AS ({HISTORY_SQL}),
o AS (SELECT DISTINCT user_id, product_id, order_number, order_id FROM history WHERE product_id IS NOT NULL),
p AS (SELECT DISTINCT user_id, product_id, dense_rank() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place FROM o),
u AS (SELECT count(DISTINCT user_id) AS users FROM p),
-- A product in a frequent sequence is itself bought by as many users.
f AS (SELECT * FROM p WHERE product_id IN (
  SELECT product_id FROM p GROUP BY product_id HAVING 20 * count(DISTINCT user_id) >= (SELECT users FROM u))),
s AS (
  SELECT [a.product_id, b.product_id] AS products, a.user_id FROM f a JOIN f b ON a.user_id = b.user_id AND a.place < b.place
  UNION
  SELECT [a.product_id, b.product_id, c.product_id], a.user_id
  FROM f a JOIN f b ON a.user_id = b.user_id AND a.place < b.place JOIN f c ON b.user_id = c.user_id AND b.place < c.place)
SELECT products, count(*) AS users, CAST(count(*) AS DOUBLE) / any_value(u.users) AS support
FROM s, u GROUP BY products HAVING 20 * count(*) >= any_value(u.users)
"""
