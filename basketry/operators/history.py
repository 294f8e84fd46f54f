"""Purchase history and the order filters around it.

History is every delivered line of a ``prior`` order, joined with its order
header. It is the input of all user, product and user-product features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.sizing import together

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def prior_orders(orders: DataFrame) -> DataFrame:
    """Orders whose ``eval_set`` is exactly ``prior`` (case- and space-sensitive)."""
    return orders.where(F.col("eval_set") == F.lit("prior"))


def train_orders(orders: DataFrame) -> DataFrame:
    """``user_id, order_id`` of orders whose ``eval_set`` is exactly ``train``."""
    return orders.where(F.col("eval_set") == F.lit("train")).select("user_id", "order_id")


def target_orders(orders: DataFrame) -> DataFrame:
    """``user_id, eval_set`` of every non-NULL ``eval_set`` other than exactly ``prior``.

    Dirty values such as ``Prior`` pass; nothing is deduplicated.
    """
    ev = F.col("eval_set")
    return orders.where(ev.isNotNull() & (ev != F.lit("prior"))).select("user_id", "eval_set")


def purchase_history(orders: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Prior orders joined to their lines, one row per line.

    Orders without lines and lines without a prior order drop; repeated lines
    stay. The filter reaches the Parquet scan of ``orders``, and the join is
    an equi-join on ``order_id`` that Spark plans as a shuffle (or broadcast,
    when adaptive execution measures a small side). ``tasks`` sets the number of
    partitions of that shuffle; see ``sizing.tasks_for``.
    """
    prior = prior_orders(orders).select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow",
        "order_hour_of_day", "days_since_prior")
    joined = together(prior, "order_id", tasks).join(together(lines.select(*LINE_COLUMNS), "order_id", tasks), "order_id", "inner")
    return joined.select(
        F.col("order_id").cast("bigint"),
        F.col("user_id").cast("bigint"),
        "eval_set",
        F.col("order_number").cast("bigint"),
        F.col("order_dow").cast("bigint"),
        F.col("order_hour_of_day").cast("bigint"),
        F.col("days_since_prior").cast("double"),
        F.col("product_id").cast("bigint"),
        F.col("add_to_cart_order").cast("bigint"),
        F.col("reordered").cast("bigint"),
    )


def train_lines(orders: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines of ``train`` orders with their ``user_id``: ``user_id, product_id, reordered``.

    ``tasks`` sets the number of partitions of the shuffle by order.
    """
    return (together(lines.select("order_id", "product_id", "reordered"), "order_id", tasks)
            .join(together(train_orders(orders), "order_id", tasks), "order_id", "inner")
            .select("user_id", "product_id", "reordered"))


def purchase_sequence(history: DataFrame) -> DataFrame:
    """Number each history line by how many times so far the user bought the product.

    ``product_seq_time`` is 1, 2, ... per (user, product), ordered by order
    number, then order id, then cart position (NULL first). Exact repeats
    take consecutive numbers.
    """
    w = (Window.partitionBy("user_id", "product_id")
         .orderBy(F.col("order_number").asc_nulls_first(),
                  F.col("order_id").asc_nulls_first(),
                  F.col("add_to_cart_order").asc_nulls_first()))
    return history.select(
        "user_id", "order_id", "order_number", "product_id", "add_to_cart_order",
        F.row_number().over(w).cast("int").alias("product_seq_time"))


def user_unique_products(history: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-NULL products bought in history by each user listed in ``users``.

    ``users`` needs a ``user_id`` column; the semi-join keeps only their lines
    and never multiplies rows, whatever ``users`` repeats.
    """
    return (history.where(F.col("product_id").isNotNull())
            .join(users.select("user_id"), "user_id", "left_semi")
            .select("user_id", "product_id")
            .distinct())


def test_users(orders: DataFrame) -> DataFrame:
    """Distinct users with an order whose ``eval_set`` is exactly ``test``."""
    return orders.where(F.col("eval_set") == F.lit("test")).select("user_id").distinct()


# DuckDB text of the history over tables named user_orders and order_products.
HISTORY_SQL = """
SELECT o.order_id, o.user_id, o.eval_set,
       CAST(o.order_number AS BIGINT) AS order_number,
       CAST(o.order_dow AS BIGINT) AS order_dow,
       CAST(o.order_hour_of_day AS BIGINT) AS order_hour_of_day,
       o.days_since_prior, l.product_id,
       CAST(l.add_to_cart_order AS BIGINT) AS add_to_cart_order,
       CAST(l.reordered AS BIGINT) AS reordered
FROM user_orders o JOIN order_products l ON o.order_id = l.order_id
WHERE o.eval_set = 'prior'
"""

PURCHASE_SEQUENCE_SQL = f"""
WITH history AS ({HISTORY_SQL})
SELECT user_id, order_id, order_number, product_id, add_to_cart_order,
       CAST(row_number() OVER (PARTITION BY user_id, product_id
            ORDER BY order_number, order_id, add_to_cart_order NULLS FIRST) AS INTEGER)
         AS product_seq_time
FROM history
"""

USER_UNIQUE_PRODUCTS_SQL = f"""
WITH history AS ({HISTORY_SQL})
SELECT DISTINCT user_id, product_id FROM history
WHERE product_id IS NOT NULL
  AND user_id IN (SELECT user_id FROM user_orders WHERE eval_set = 'test')
"""

PRIOR_ORDERS_SQL = "SELECT * FROM user_orders WHERE eval_set = 'prior'"

TRAIN_ORDERS_SQL = "SELECT user_id, order_id FROM user_orders WHERE eval_set = 'train'"

TARGET_ORDERS_SQL = """
SELECT user_id, eval_set FROM user_orders WHERE eval_set IS NOT NULL AND eval_set <> 'prior'
"""

TRAIN_LINES_SQL = """
SELECT o.user_id, l.product_id, l.reordered
FROM order_products l JOIN user_orders o ON l.order_id = o.order_id
WHERE o.eval_set = 'train'
"""
