"""What users buy again: products that are due, and how well simple baskets predict reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.derived import whole_days
from basketry.functions.sizing import together
from basketry.operators.history import HISTORY_SQL, train_lines, train_orders
from basketry.operators.insights import USER_TOP_PRODUCTS_SQL


def order_days(orders: DataFrame) -> DataFrame:
    """``order_id, day, last_day, last_prior_day``: days since the user's first order, at the
    order, at the user's last one and at the last one whose ``eval_set`` is exactly ``prior``.

    Gaps count in whole days, missing ones as none.
    """
    user = Window.partitionBy("user_id")
    so_far = user.orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.coalesce(whole_days("days_since_prior"), F.lit(0))
    days = orders.select("order_id", "user_id", "order_number", "eval_set", F.sum(gap).over(so_far).alias("day"), F.sum(gap).over(user).alias("last_day"))
    prior = F.max(F.when(F.col("eval_set") == "prior", F.struct("order_number", "order_id", "day"))).over(user)
    return days.select("order_id", "day", "last_day", prior["day"].alias("last_prior_day"))


def purchases(history: DataFrame) -> DataFrame:
    """``order_id, user_id, order_number, product_id``: repeated lines of an order are one purchase."""
    return (history.where(F.col("product_id").isNotNull())
            .select("order_id", "user_id", "order_number", "product_id").distinct())


def repurchase_survival_curve(orders: DataFrame, history: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per product and number of days, the share of purchases still without the next one (Kaplan-Meier).

    A wait runs from a purchase to the same user's next purchase of the product. Without one
    it is cut off at the user's last prior order, as nothing later is known, and counts
    only among the waits ``at_risk`` up to then. A row stands for a length at which waits ended.
    ``tasks`` sets the number of partitions in which users' purchases are ordered.
    """
    in_turn = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    waits = (together(purchases(history).join(order_days(together(orders, "user_id", tasks)), "order_id"), "user_id", tasks)
             .withColumn("next_day", F.lead("day").over(in_turn))
             .select("product_id", (F.coalesce("next_day", "last_prior_day") - F.col("day")).alias("days"),
                     F.col("next_day").isNotNull().alias("ended")))
    lengths = waits.groupBy("product_id", "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("bought_again"))
    by_length = Window.partitionBy("product_id").orderBy("days")
    at_least = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lengths.withColumn("at_risk", F.sum("waits").over(at_least)).where(F.col("bought_again") > 0)
            .select("product_id", "days", "at_risk", "bought_again",
                    F.product(1 - F.col("bought_again") / F.col("at_risk")).over(up_to).alias("still_waiting")))


def products_due_for_reorder(orders: DataFrame, history: DataFrame, tasks: int | None = None) -> DataFrame:
    """Products that a user last bought at least their usual interval ago.

    The interval is the mean number of days between the user's purchases of the product, so
    it needs two orders that hold it. Time runs up to the user's last order of any kind;
    gaps count in whole days, missing ones as none. Repeated lines are one purchase.
    ``tasks`` sets the number of partitions in which users' purchases are gathered.
    """
    bought = together(purchases(history).join(order_days(together(orders, "user_id", tasks)), "order_id"), "user_id", tasks)
    order = F.struct("order_number", "order_id", "day")
    pairs = bought.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min(order)["day"].alias("first"), F.max(order)["day"].alias("last"),
        F.max("last_day").alias("last_day"))
    return (pairs.where(F.col("purchases") >= 2)
            .select("user_id", "product_id", "purchases",
                    ((F.col("last") - F.col("first")) / (F.col("purchases") - 1)).alias("mean_interval_days"),
                    (F.col("last_day") - F.col("last")).alias("days_since_last"))
            .where(F.col("days_since_last") >= F.col("mean_interval_days")))


def next_basket_backtest(top_products: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """Precision and recall of each user's ``top_products`` against the reorders of their train orders.

    One row per list length from 1 to ``k``. Users count when they have a list and a train
    order, also one without reorders. One aggregate yields all lengths.
    """
    again = (train_lines(orders, lines).where((F.col("reordered") == 1) & F.col("product_id").isNotNull())
             .select("user_id", "product_id").distinct())
    tested = (train_orders(orders).select("user_id").distinct()
              .join(again.groupBy("user_id").agg(F.count(F.lit(1)).alias("again")), "user_id", "left"))
    entries = (top_products.select("user_id", "product_id", "rank").join(tested, "user_id")
               .join(again.withColumn("hit", F.lit(True)), ["user_id", "product_id"], "left"))
    first = F.col("rank") == 1
    totals = entries.agg(
        F.count_if(first).alias("users"),
        F.coalesce(F.sum(F.when(first, F.col("again"))), F.lit(0)).alias("bought_again"),
        *[F.count_if(F.col("rank") <= n).alias(f"recommended_{n}") for n in range(1, k + 1)],
        *[F.count_if((F.col("rank") <= n) & F.col("hit")).alias(f"hits_{n}") for n in range(1, k + 1)])
    lengths = F.array(*[F.struct(F.lit(n).alias("k"), F.col(f"recommended_{n}").alias("recommended"),
                                 F.col(f"hits_{n}").alias("hits")) for n in range(1, k + 1)])
    return (totals.select("users", "bought_again", F.inline(lengths))
            .select("k", "users", "recommended", "bought_again", "hits",
                    F.try_divide("hits", "recommended").alias("precision"),
                    F.try_divide("hits", "bought_again").alias("recall")))


PRODUCTS_DUE_FOR_REORDER_SQL = f"""
WITH history AS ({HISTORY_SQL}), g AS (
  SELECT *, CASE WHEN days_since_prior IS NULL OR isnan(days_since_prior) THEN 0
                 ELSE CAST(trunc(days_since_prior) AS BIGINT) END AS gap FROM user_orders),
d AS (
  SELECT order_id, user_id, row_number() OVER w AS place, sum(gap) OVER w AS day FROM g
  WINDOW w AS (PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING)),
ends AS (SELECT user_id, arg_max(day, place) AS last_day FROM d GROUP BY user_id),
p AS (SELECT DISTINCT h.user_id, h.product_id, d.place, d.day FROM history h JOIN d ON h.order_id = d.order_id
      WHERE h.product_id IS NOT NULL),
c AS (SELECT user_id, product_id, count(*) AS purchases, arg_min(day, place) AS first, arg_max(day, place) AS last
      FROM p GROUP BY user_id, product_id HAVING count(*) >= 2)
SELECT c.user_id, product_id, CAST(purchases AS BIGINT) AS purchases,
       CAST(last - first AS DOUBLE) / (purchases - 1) AS mean_interval_days,
       CAST(last_day - last AS BIGINT) AS days_since_last
FROM c JOIN ends ON c.user_id = ends.user_id
WHERE last_day - last >= CAST(last - first AS DOUBLE) / (purchases - 1)
"""

NEXT_BASKET_BACKTEST_SQL = f"""
WITH tops AS ({USER_TOP_PRODUCTS_SQL}),
tested AS (SELECT DISTINCT user_id FROM tops WHERE user_id IN (SELECT user_id FROM user_orders WHERE eval_set = 'train')),
truth AS (
  SELECT DISTINCT o.user_id, l.product_id FROM order_products l JOIN user_orders o ON l.order_id = o.order_id
  WHERE o.eval_set = 'train' AND l.reordered = 1 AND l.product_id IS NOT NULL
    AND o.user_id IN (SELECT user_id FROM tested)),
c AS (
  SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM tested) AS users,
         (SELECT count(*) FROM tops WHERE rank <= k AND user_id IN (SELECT user_id FROM tested)) AS recommended,
         (SELECT count(*) FROM truth) AS bought_again,
         (SELECT count(*) FROM tops t JOIN truth b ON t.user_id = b.user_id AND t.product_id = b.product_id
          WHERE t.rank <= k) AS hits
  FROM range(1, 11) AS r(k))
SELECT k, users, recommended, bought_again, hits, CAST(hits AS DOUBLE) / nullif(recommended, 0) AS precision,
       CAST(hits AS DOUBLE) / nullif(bought_again, 0) AS recall
FROM c
"""

REPURCHASE_SURVIVAL_CURVE_SQL = f"""
WITH history AS ({HISTORY_SQL}), g AS (
  SELECT *, CASE WHEN days_since_prior IS NULL OR isnan(days_since_prior) THEN 0
                 ELSE CAST(trunc(days_since_prior) AS BIGINT) END AS gap FROM user_orders),
d AS (
  SELECT order_id, user_id, eval_set, row_number() OVER w AS place, sum(gap) OVER w AS day FROM g
  WINDOW w AS (PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING)),
ends AS (SELECT user_id, arg_max(day, place) AS last_day FROM d WHERE eval_set = 'prior' GROUP BY user_id),
p AS (SELECT DISTINCT h.user_id, h.product_id, d.place, d.day FROM history h JOIN d ON h.order_id = d.order_id
      WHERE h.product_id IS NOT NULL),
n AS (SELECT p.*, lead(day) OVER (PARTITION BY user_id, product_id ORDER BY place) AS next_day FROM p),
w AS (SELECT product_id, coalesce(next_day, last_day) - day AS days, next_day IS NOT NULL AS ended
      FROM n JOIN ends ON n.user_id = ends.user_id),
e AS (SELECT DISTINCT product_id, days FROM w WHERE ended),
c AS (SELECT e.product_id, e.days, count(*) AS at_risk, count(*) FILTER (ended AND w.days = e.days) AS bought_again
      FROM e JOIN w ON e.product_id = w.product_id AND w.days >= e.days GROUP BY e.product_id, e.days)
SELECT product_id, CAST(days AS BIGINT) AS days, at_risk, bought_again,
       product(1 - CAST(bought_again AS DOUBLE) / at_risk) OVER (PARTITION BY product_id ORDER BY days) AS still_waiting
FROM c
"""
