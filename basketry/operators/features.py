"""User, product and user-product purchase features, and the feature matrix.

The four feature tables are group-by aggregates of the purchase history
(``user_cadence`` aggregates all orders). Two forms exist for the user and
product tables:

* the direct form (``user_basket``, ``product_features``) states each feature
  the way it is defined: a distinct count, and a count over a per-user
  purchase sequence;
* the roll-up form (``pair_stats`` -> ``user_basket_from_pairs`` /
  ``product_features_from_pairs``) aggregates history once by
  (user, product), keeping a few helper counts, and rolls the much smaller
  pair table up by user and by product. That removes the distinct aggregate
  (a second shuffle of every line) and the window sort over all lines, and
  every step is a partial-then-final aggregate, so a hot product or user is
  collapsed map-side before anything is shuffled.

Jobs use the roll-up form; the direct form is kept as its cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.derived import ratio, round_half_up, whole_days
from basketry.functions.duckdb_text import rounded_ratio
from basketry.functions.sizing import broadcast_if_small, together
from basketry.operators.history import HISTORY_SQL
from basketry.schemas import MATRIX_COLUMNS


def user_cadence(orders: DataFrame) -> DataFrame:
    """Per user over all orders (target included): last order number, sum and mean gap.

    Gaps are truncated to whole days before aggregating; NULL and NaN gaps
    are skipped, so both are NULL for a user with no gap.
    """
    gap = whole_days("days_since_prior")
    return orders.groupBy("user_id").agg(
        F.max("order_number").cast("bigint").alias("max_order_number"),
        F.sum(gap).cast("bigint").alias("sum_days_prior"),
        F.avg(gap).alias("avg_days_prior"),
    )


def user_basket(history: DataFrame) -> DataFrame:
    """Per user with history: lines, distinct products and the reorder ratio.

    ``reordered_ratio`` is (lines with reordered = 1) / (lines of orders after
    the first), rounded to 4 places; NULL when the user has no later line.
    """
    return history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_product_bought"),
        F.count_distinct("product_id").alias("num_distinct_product_bought"),
        round_half_up(ratio(F.count_if(F.col("reordered") == 1),
                            F.count_if(F.col("order_number") > 1)), 4).alias("reordered_ratio"),
    )


def user_product_features(history: DataFrame) -> DataFrame:
    """Per (user, product): lines, first and last order number, mean cart position."""
    return pair_stats(history).select("user_id", "product_id", "number_of_orders",
                                      "prod_min_order_num", "prod_max_order_num",
                                      "seq_add_to_order")


def product_features(history: DataFrame) -> DataFrame:
    """Per product: lines, reorder flag sum, buyers and repeat buyers (via the sequence).

    Buyers are the lines numbered 1 by ``purchase_sequence``, repeat buyers
    the lines numbered 2.
    """
    w = (Window.partitionBy("user_id", "product_id")
         .orderBy("order_number", "order_id", F.col("add_to_cart_order").asc_nulls_first()))
    numbered = history.select("user_id", "product_id", "reordered",
                              F.row_number().over(w).alias("product_seq_time"))
    return numbered.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("num_product_ordered"),
        F.sum("reordered").cast("bigint").alias("sum_reordered"),
        F.count_if(F.col("product_seq_time") == 1).alias("seq_is_one"),
        F.count_if(F.col("product_seq_time") == 2).alias("seq_is_two"),
    )


def pair_stats(history: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (user, product) of history with the pair features and helper counts.

    Helper columns (prefixed ``_``) let user and product features be rolled
    up from this table instead of from every line. With ``tasks``, each user's lines
    are first brought together in that many partitions: a line is narrower than the
    statistics of its pair.
    """
    state = together(history, "user_id", tasks).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.min("order_number").cast("bigint").alias("prod_min_order_num"),
        F.max("order_number").cast("bigint").alias("prod_max_order_num"),
        F.sum("add_to_cart_order").cast("bigint").alias("_cart_sum"),
        F.count("add_to_cart_order").alias("_cart_n"),
        F.sum("reordered").cast("bigint").alias("_flag_sum"),
        F.count_if(F.col("reordered") == 1).alias("_reordered_lines"),
        F.count_if(F.col("order_number") > 1).alias("_later_lines"),
    )
    return with_cart_position(state)


def with_cart_position(state: DataFrame) -> DataFrame:
    """Add ``seq_add_to_order``, the mean cart position rounded to 2 places, from the helper sums."""
    return state.withColumn("seq_add_to_order",
                            round_half_up(ratio("_cart_sum", "_cart_n"), 2))


# Helper columns of pair_stats and how two partial states of one pair combine.
PAIR_STATE_MERGE = {
    "number_of_orders": F.sum,
    "prod_min_order_num": F.min,
    "prod_max_order_num": F.max,
    "_cart_sum": F.sum,
    "_cart_n": F.sum,
    "_flag_sum": F.sum,
    "_reordered_lines": F.sum,
    "_later_lines": F.sum,
}


def merge_pair_stats(*states: DataFrame) -> DataFrame:
    """Combine ``pair_stats`` computed over disjoint sets of history lines.

    Every helper is a sum, min or max, so the merge equals ``pair_stats`` over
    all the lines together; this is what lets features be refreshed from new
    deliveries without re-reading old ones.
    """
    cols = ["user_id", "product_id"] + list(PAIR_STATE_MERGE)
    union = states[0].select(*cols)
    for s in states[1:]:
        union = union.unionByName(s.select(*cols))
    merged = union.groupBy("user_id", "product_id").agg(
        *[fn(c).cast("bigint").alias(c) for c, fn in PAIR_STATE_MERGE.items()])
    return with_cart_position(merged)


def user_basket_from_pairs(pairs: DataFrame) -> DataFrame:
    """``user_basket`` rolled up from ``pair_stats``: a NULL product is one pair, not counted as distinct."""
    return pairs.groupBy("user_id").agg(
        F.sum("number_of_orders").cast("bigint").alias("num_product_bought"),
        F.count("product_id").alias("num_distinct_product_bought"),
        round_half_up(ratio(F.sum("_reordered_lines"), F.sum("_later_lines")), 4)
        .alias("reordered_ratio"),
    )


def product_features_from_pairs(pairs: DataFrame) -> DataFrame:
    """``product_features`` rolled up from ``pair_stats``.

    Each pair is one buyer, so buyers is the pair count and repeat buyers the
    pairs with two or more lines.
    """
    return pairs.groupBy("product_id").agg(
        F.sum("number_of_orders").cast("bigint").alias("num_product_ordered"),
        F.sum("_flag_sum").cast("bigint").alias("sum_reordered"),
        F.count(F.lit(1)).alias("seq_is_one"),
        F.count_if(F.col("number_of_orders") >= 2).alias("seq_is_two"),
    )


def feature_tables(orders: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
    """The four feature tables, user and product ones rolled up from the pair table.

    Callers that write all four should store ``pair_stats`` first (or pass a
    stored history) so the pair aggregate is computed once.
    """
    pairs = pair_stats(history)
    return {
        "user_cadence": user_cadence(orders),
        "user_basket": user_basket_from_pairs(pairs),
        "user_product_features": pairs.select(
            "user_id", "product_id", "number_of_orders", "prod_min_order_num",
            "prod_max_order_num", "seq_add_to_order"),
        "product_features": product_features_from_pairs(pairs),
    }


def user_profile(cadence: DataFrame, basket: DataFrame) -> DataFrame:
    """Cadence and basket features of users present in both (users without history drop)."""
    return cadence.join(basket, "user_id", "inner")


def user_product_profile(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Each pair with its user's six features."""
    return pairs.join(users, "user_id", "inner")


def feature_matrix(pair_features: DataFrame, cadence: DataFrame, basket: DataFrame,
                   products: DataFrame, product_rows_limit: int | None = 1_000_000,
                   tasks: int | None = None) -> DataFrame:
    """One row per (user, product) with the 14 features, in the stored column order.

    Pairs join the user tables on ``user_id`` (shuffled: users grow with the
    data), then the product table on ``product_id``. The product table has
    one row per product sold, so it is broadcast when a row count proves it
    small and joined by shuffle otherwise. Pass ``product_rows_limit=None``
    when ``products`` is not stored yet, to skip the counting job and leave
    the choice to adaptive execution. Pairs with a NULL product drop. With ``tasks``,
    the matrix lies in that many partitions by user.
    """
    users = user_profile(cadence, basket)
    pair_features, users = together(pair_features, "user_id", tasks), together(users, "user_id", tasks)
    prod = products.where(F.col("product_id").isNotNull())
    if product_rows_limit is not None:
        prod = broadcast_if_small(prod, product_rows_limit)
    joined = user_product_profile(pair_features, users).join(prod, "product_id", "inner")
    return joined.select(*MATRIX_COLUMNS)


USER_CADENCE_SQL = """
WITH g AS (
  SELECT user_id, order_number,
         CASE WHEN isnan(days_since_prior) THEN NULL
              ELSE CAST(trunc(days_since_prior) AS BIGINT) END AS gap
  FROM user_orders)
SELECT user_id, CAST(max(order_number) AS BIGINT) AS max_order_number,
       CAST(sum(gap) AS BIGINT) AS sum_days_prior, avg(gap) AS avg_days_prior
FROM g GROUP BY user_id
"""

USER_BASKET_SQL = f"""
WITH history AS ({HISTORY_SQL}), c AS (
  SELECT user_id, count(*) AS n, count(DISTINCT product_id) AS d,
         CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE order_number > 1) AS BIGINT) AS b
  FROM history GROUP BY user_id)
SELECT user_id, CAST(n AS BIGINT) AS num_product_bought,
       CAST(d AS BIGINT) AS num_distinct_product_bought,
       {rounded_ratio('a', 'b', 4)} AS reordered_ratio
FROM c
"""

USER_PRODUCT_FEATURES_SQL = f"""
WITH history AS ({HISTORY_SQL}), c AS (
  SELECT user_id, product_id, count(*) AS n, min(order_number) AS lo, max(order_number) AS hi,
         CAST(sum(add_to_cart_order) AS BIGINT) AS a, CAST(count(add_to_cart_order) AS BIGINT) AS b
  FROM history GROUP BY user_id, product_id)
SELECT user_id, product_id, CAST(n AS BIGINT) AS number_of_orders,
       CAST(lo AS BIGINT) AS prod_min_order_num, CAST(hi AS BIGINT) AS prod_max_order_num,
       {rounded_ratio('a', 'b', 2)} AS seq_add_to_order
FROM c
"""

PRODUCT_FEATURES_SQL = f"""
WITH history AS ({HISTORY_SQL}), seq AS (
  SELECT product_id, reordered,
         row_number() OVER (PARTITION BY user_id, product_id
                            ORDER BY order_number, order_id, add_to_cart_order NULLS FIRST) AS s
  FROM history)
SELECT product_id, CAST(count(*) AS BIGINT) AS num_product_ordered,
       CAST(sum(reordered) AS BIGINT) AS sum_reordered,
       CAST(count(*) FILTER (WHERE s = 1) AS BIGINT) AS seq_is_one,
       CAST(count(*) FILTER (WHERE s = 2) AS BIGINT) AS seq_is_two
FROM seq GROUP BY product_id
"""

FEATURE_MATRIX_SQL = f"""
WITH up AS ({USER_PRODUCT_FEATURES_SQL}), uc AS ({USER_CADENCE_SQL}),
     ub AS ({USER_BASKET_SQL}), pf AS ({PRODUCT_FEATURES_SQL})
SELECT up.user_id, up.product_id, number_of_orders, prod_min_order_num, prod_max_order_num,
       seq_add_to_order, max_order_number, sum_days_prior, avg_days_prior,
       num_product_bought, num_distinct_product_bought, reordered_ratio,
       num_product_ordered, sum_reordered, seq_is_one, seq_is_two
FROM up JOIN uc ON up.user_id = uc.user_id JOIN ub ON up.user_id = ub.user_id
        JOIN pf ON up.product_id = pf.product_id
"""

USER_PROFILE_SQL = f"""
SELECT uc.user_id, max_order_number, sum_days_prior, avg_days_prior,
       num_product_bought, num_distinct_product_bought, reordered_ratio
FROM ({USER_CADENCE_SQL}) uc JOIN ({USER_BASKET_SQL}) ub ON uc.user_id = ub.user_id
"""
