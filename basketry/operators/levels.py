"""Sales by department and aisle, weekday and hour, with all subtotals in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.history import HISTORY_SQL

#: The columns that each level splits by.
PRODUCT_LEVELS = {"all": (), "department": ("department_id",), "aisle": ("department_id", "aisle_id")}
TIME_LEVELS = {"all": (), "weekday": ("order_dow",), "hour": ("order_dow", "order_hour_of_day")}


def _at_every_level(df: DataFrame, name: str, levels: dict[str, tuple[str, ...]]) -> DataFrame:
    """Each row once for each level, without the columns that the level does not split by."""
    columns = max(levels.values(), key=len)
    rows = [F.struct(F.lit(level).alias(name), *[(F.col(c) if c in own else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in columns])
            for level, own in levels.items()]
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(*rows)))


def sales_by_all_levels(history: DataFrame, products: DataFrame, parts: int | None = None) -> DataFrame:
    """Lines, orders and buyers for every combination of a product level and a time level.

    Lines are counted per order and aisle first. An order has one weekday and hour, so orders add up
    over time once each counts once per product group; buyers are counted per user last. So no
    level needs a distinct count over all lines. NULLs in the data form groups of their own, which the
    level columns tell from totals. Lines of products outside the catalog are left out.

    Each user's rows meet in one of ``parts`` partitions before they are repeated for every level,
    so the repeats are never shuffled. Let ``parts`` grow with the number of lines; None leaves it to Spark.
    """
    order = ["order_id", "user_id", "order_dow", "order_hour_of_day"]
    product, time = ["product_level", *PRODUCT_LEVELS["aisle"]], ["time_level", *TIME_LEVELS["hour"]]
    lines = (history.join(products.select("product_id", "department_id", "aisle_id"), "product_id")
             .select(*order[:2], *[F.col(c).cast("int").alias(c) for c in order[2:]], "department_id", "aisle_id")
             .groupBy(*order, "department_id", "aisle_id").agg(F.count(F.lit(1)).alias("lines"))
             .repartition(*([parts] if parts else []), "user_id"))
    orders = _at_every_level(lines, "product_level", PRODUCT_LEVELS).groupBy(*order, *product).agg(F.sum("lines").alias("lines"))
    users = (_at_every_level(orders, "time_level", TIME_LEVELS).groupBy("user_id", *product, *time)
             .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders")))
    return (users.groupBy(*product, *time).agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"))
            .select("product_level", "time_level", *product[1:], *time[1:], "lines", "orders", "buyers"))


SALES_BY_ALL_LEVELS_SQL = f"""
WITH history AS ({HISTORY_SQL}), s AS (
  SELECT h.*, p.department_id, p.aisle_id FROM history h JOIN products p ON h.product_id = p.product_id)
SELECT CASE WHEN grouping(department_id) = 1 THEN 'all' WHEN grouping(aisle_id) = 1 THEN 'department' ELSE 'aisle' END AS product_level,
       CASE WHEN grouping(order_dow) = 1 THEN 'all' WHEN grouping(order_hour_of_day) = 1 THEN 'weekday' ELSE 'hour' END AS time_level,
       department_id, aisle_id, CAST(order_dow AS INTEGER) AS order_dow, CAST(order_hour_of_day AS INTEGER) AS order_hour_of_day,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM s GROUP BY GROUPING SETS (
  (), (department_id), (department_id, aisle_id), (order_dow), (department_id, order_dow), (department_id, aisle_id, order_dow),
  (order_dow, order_hour_of_day), (department_id, order_dow, order_hour_of_day),
  (department_id, aisle_id, order_dow, order_hour_of_day))
"""
