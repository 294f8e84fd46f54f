"""The documented feature reports: the same aggregates as the feature tables,
with the report's own names, rounding and sort order.

Sorting is a global ``orderBy``: Spark samples the keys, range-partitions
the rows and sorts each range in parallel, so no task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.derived import present, ratio, round_half_up
from basketry.functions.duckdb_text import rounded_ratio
from basketry.operators.features import PRODUCT_FEATURES_SQL, USER_PRODUCT_FEATURES_SQL
from basketry.operators.features import pair_stats, product_features_from_pairs
from basketry.operators.history import HISTORY_SQL


def user_cadence_report(orders: DataFrame) -> DataFrame:
    """Per user: last order number, integer part of the summed raw gaps, mean gap to 2 places.

    Gaps are summed as exact decimals (so 7.5 + 10.9 + 5.0 is 23.4, truncated
    to 23) and averaged the same way before rounding half up. NULL and NaN
    gaps are skipped. Sorted by user.
    """
    gap = present("days_since_prior").cast("decimal(18,6)")
    return (orders.groupBy("user_id").agg(
        F.max("order_number").cast("bigint").alias("max_order_number"),
        F.sum(gap).cast("int").alias("sum_days_prior"),
        F.round(F.avg(gap), 2).cast("double").alias("avg_days_prior"))
        .orderBy("user_id"))


def user_basket_report(history: DataFrame) -> DataFrame:
    """Per user: lines, distinct products, both parts of the reorder ratio and the ratio.

    Rolled up from the (user, product) aggregate, so no distinct count runs
    over the lines. Sorted by user.
    """
    pairs = pair_stats(history)
    return (pairs.groupBy("user_id").agg(
        F.sum("number_of_orders").cast("bigint").alias("product_bought"),
        F.count("product_id").alias("unique_product_bought"),
        F.sum("_reordered_lines").cast("bigint").alias("num_reordered"),
        F.sum("_later_lines").cast("bigint").alias("num_order_number"))
        .withColumn("reorder_ratio",
                    round_half_up(ratio("num_reordered", "num_order_number"), 4))
        .orderBy("user_id"))


def user_product_report(history: DataFrame) -> DataFrame:
    """The user-product features under the report's names, sorted by user, then product."""
    return (pair_stats(history).select(
        "user_id", "product_id",
        F.col("number_of_orders").alias("num_of_orders"),
        F.col("prod_min_order_num").alias("min_order_num"),
        F.col("prod_max_order_num").alias("max_order_num"),
        "seq_add_to_order")
        .orderBy("user_id", "product_id"))


def product_report(history: DataFrame) -> DataFrame:
    """The product features sorted by product."""
    return product_features_from_pairs(pair_stats(history)).orderBy("product_id")


USER_CADENCE_REPORT_SQL = f"""
WITH g AS (
  SELECT user_id, order_number,
         CASE WHEN isnan(days_since_prior) THEN NULL ELSE days_since_prior END AS gap
  FROM user_orders), c AS (
  SELECT user_id, max(order_number) AS mx, sum(CAST(gap AS DECIMAL(18, 6))) AS s,
         CAST(sum(CAST(round(gap * 1000000) AS BIGINT)) AS BIGINT) AS a,
         CAST(count(gap) AS BIGINT) * 1000000 AS b
  FROM g GROUP BY user_id)
SELECT user_id, CAST(mx AS BIGINT) AS max_order_number,
       CAST(trunc(s) AS INTEGER) AS sum_days_prior, {rounded_ratio('a', 'b', 2)} AS avg_days_prior
FROM c ORDER BY user_id
"""

USER_BASKET_REPORT_SQL = f"""
WITH history AS ({HISTORY_SQL}), c AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS product_bought,
         CAST(count(DISTINCT product_id) AS BIGINT) AS unique_product_bought,
         CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS num_reordered,
         CAST(count(*) FILTER (WHERE order_number > 1) AS BIGINT) AS num_order_number
  FROM history GROUP BY user_id)
SELECT *, {rounded_ratio('num_reordered', 'num_order_number', 4)} AS reorder_ratio FROM c ORDER BY user_id
"""

USER_PRODUCT_REPORT_SQL = f"""
SELECT user_id, product_id, number_of_orders AS num_of_orders,
       prod_min_order_num AS min_order_num, prod_max_order_num AS max_order_num, seq_add_to_order
FROM ({USER_PRODUCT_FEATURES_SQL}) ORDER BY user_id, product_id
"""

PRODUCT_REPORT_SQL = f"SELECT * FROM ({PRODUCT_FEATURES_SQL}) ORDER BY product_id"
