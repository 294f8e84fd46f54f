"""Descriptive analytics over the catalog and the order history.

Each function is a short chain of built-in operators. Patterns used
throughout:

* lines are aggregated before any join that only needs per-key totals
  (partial aggregation collapses a hot key map-side);
* the catalog and its dimensions are joined by broadcast only after a row
  count bounds them (``broadcast_if_small``); otherwise Spark shuffles;
* "share of all" columns divide by a total taken with an unpartitioned
  window over the already aggregated result, whose size is bounded by the
  number of groups, never by the number of lines;
* top-k lists use ``orderBy(...).limit(k)`` (a per-partition top-k merged at
  the end) or a window partitioned by the group key over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.derived import present, ratio, whole_days
from basketry.functions.sizing import broadcast_if_small, together
from basketry.operators.history import HISTORY_SQL

# Row limit under which a dimension or catalog table is broadcast.
DIMENSION_ROWS = 1_000_000

def _is_reorder():
    """True for lines flagged as reorders."""
    return F.col("reordered") == 1


def _dim(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, DIMENSION_ROWS)


def product_catalog_enriched(products: DataFrame, aisles: DataFrame,
                             departments: DataFrame) -> DataFrame:
    """Every product with its aisle and department names (NULL when the id names none)."""
    return (products
            .join(_dim(aisles.select("aisle_id", "aisle")), "aisle_id", "left")
            .join(_dim(departments.select("department_id", "department")), "department_id", "left")
            .select("product_id", "product_name", "aisle_id", "aisle", "department_id",
                    "department"))


def _catalogued(history: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    """History lines of products in the catalog, with the named product columns."""
    return history.join(_dim(products.select("product_id", *cols)), "product_id", "inner")


def reorder_rate_by_department(history: DataFrame, products: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Per department: lines, reorders, reorder rate and share of all catalogued lines."""
    per = (_catalogued(history, products, "department_id")
           .groupBy("department_id").agg(
               F.count(F.lit(1)).alias("lines"),
               F.count_if(_is_reorder()).alias("reordered_lines")))
    total = F.sum("lines").over(Window.partitionBy())
    return (per.join(_dim(departments.select("department_id", "department")),
                     "department_id", "left")
            .select("department_id", "department", "lines", "reordered_lines",
                    ratio("reordered_lines", "lines").alias("reorder_rate"),
                    ratio("lines", total).alias("line_share")))


def reorder_rate_by_aisle(history: DataFrame, products: DataFrame,
                          aisles: DataFrame) -> DataFrame:
    """Per aisle: lines, reorders, reorder rate and distinct buyers.

    Buyers are counted from a (aisle, user) pre-aggregate rather than a
    distinct count over every line.
    """
    lines = _catalogued(history, products, "aisle_id")
    per_user = lines.groupBy("aisle_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_reorder()).alias("r"))
    per = per_user.groupBy("aisle_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("r").cast("bigint").alias("reordered_lines"),
        F.count("user_id").alias("buyers"))
    return (per.join(_dim(aisles.select("aisle_id", "aisle")), "aisle_id", "left")
            .select("aisle_id", "aisle", "lines", "reordered_lines",
                    ratio("reordered_lines", "lines").alias("reorder_rate"), "buyers"))


def top_reordered_products_per_department(history: DataFrame, products: DataFrame,
                                          k: int = 10) -> DataFrame:
    """The ``k`` products of each department with the most reordered history lines."""
    per = (history.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_is_reorder()).alias("reordered_lines"))
        .join(_dim(products.select("product_id", "product_name", "department_id")),
              "product_id", "inner")
        .where(F.col("department_id").isNotNull()))
    w = Window.partitionBy("department_id").orderBy(F.desc("reordered_lines"),
                                                    F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("department_id", "rank", "product_id", "product_name", "reordered_lines",
                    "lines"))


def order_volume_by_dow_hour(orders: DataFrame) -> DataFrame:
    """Orders and distinct ordering users per (day of week, hour of day)."""
    per_user = orders.groupBy("order_dow", "order_hour_of_day", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("order_dow", "order_hour_of_day").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count(F.lit(1)).alias("users"))


def days_since_prior_histogram(orders: DataFrame) -> DataFrame:
    """Orders per whole-day gap, and each day's share of all orders with a gap."""
    per = (orders.select(whole_days("days_since_prior").alias("day"))
           .where(F.col("day").isNotNull())
           .groupBy("day").agg(F.count(F.lit(1)).alias("orders")))
    return per.select("day", "orders",
                      ratio("orders", F.sum("orders").over(Window.partitionBy())).alias("share"))


def basket_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, basket_size``: delivered lines per order, 0 for orders without lines."""
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return (orders.select("order_id").join(counts, "order_id", "left")
            .select("order_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("basket_size")))


def basket_size_distribution(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of prior and train orders with each basket size (empty baskets included)."""
    kept = orders.where(F.col("eval_set").isin("prior", "train"))
    return (basket_sizes(kept, lines).groupBy("basket_size")
            .agg(F.count(F.lit(1)).alias("orders")))


def reorder_rate_by_cart_position(history: DataFrame) -> DataFrame:
    """Lines, reorders and reorder rate per cart position."""
    return (history.groupBy("add_to_cart_order").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(_is_reorder()).alias("reordered_lines"))
        .withColumn("reorder_rate", ratio("reordered_lines", "lines")))


def first_order_top_products(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products bought by the most users in their first order."""
    per = (history.where((F.col("order_number") == 1) & F.col("product_id").isNotNull())
           .groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("first_buyers")))
    top = per.orderBy(F.desc("first_buyers"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("first_buyers"), F.asc("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                      "first_buyers")


def order_number_retention(orders: DataFrame) -> DataFrame:
    """For every n up to the largest order number: users with an n-th order, and their share.

    Users are counted by their last order number m, then each count is
    spread over n = 1..m: the expansion works on one row per distinct m, not
    per user.
    """
    per_max = (orders.groupBy("user_id").agg(F.max("order_number").alias("m"))
               .where(F.col("m") >= 1)
               .groupBy("m").agg(F.count(F.lit(1)).alias("c")))
    reach = (per_max.select(F.explode(F.sequence(F.lit(1), F.col("m"))).alias("n"), "c")
             .groupBy("n").agg(F.sum("c").cast("bigint").alias("users")))
    first = F.max(F.when(F.col("n") == 1, F.col("users"))).over(Window.partitionBy())
    return reach.select(F.col("n").cast("bigint").alias("order_number"), "users",
                        ratio("users", first).alias("retention"))


def reorder_rate_by_days_since_prior(history: DataFrame) -> DataFrame:
    """Lines, reorders and reorder rate per whole-day gap of the line's order."""
    return (history.withColumn("day", whole_days("days_since_prior"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("lines"),
                                F.count_if(_is_reorder()).alias("reordered_lines"))
            .withColumn("reorder_rate", ratio("reordered_lines", "lines")))


def file_arrivals(landing_files: DataFrame) -> DataFrame:
    """``file_id, first_event_time``: each file's earliest arrival notice."""
    return landing_files.groupBy("file_id").agg(F.min("event_time").alias("first_event_time"))


def hour_of(ts) -> F.Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def hourly_line_arrivals(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Lines and files landed per UTC hour of each file's first notice.

    Lines are counted per file first, so only one row per file meets the
    notices; files without a notice are left out.
    """
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    arrivals = file_arrivals(landing_files)
    return (per_file.join(arrivals, "file_id", "inner")
            .groupBy(hour_of("first_event_time").alias("hour"))
            .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files")))


def user_order_timeline(orders: DataFrame) -> DataFrame:
    """Days since the user's first order, as the running sum of gaps (NULL and NaN as 0)."""
    w = (Window.partitionBy("user_id").orderBy("order_number", "order_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gap = F.coalesce(present("days_since_prior"), F.lit(0.0))
    return orders.select("order_id", "user_id", "order_number",
                         F.sum(gap).over(w).alias("days_since_first_order"))


def product_repurchase_interval(history: DataFrame, orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per product: number and mean of day intervals between a user's consecutive purchases.

    ``tasks`` sets the number of partitions in which users' purchases are ordered.
    """
    days = user_order_timeline(together(orders, "user_id", tasks)).select("order_id", "days_since_first_order")
    purchases = (history.where(F.col("product_id").isNotNull())
                 .select("user_id", "order_id", "order_number", "product_id").distinct()
                 .join(days, "order_id", "inner"))
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    gaps = together(purchases, "user_id", tasks).select(
        "product_id",
        (F.col("days_since_first_order") - F.lag("days_since_first_order").over(w))
        .alias("interval"))
    return (gaps.where(F.col("interval").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_intervals"),
                                       F.avg("interval").alias("mean_interval_days")))


def user_top_products(pair_features: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` most bought products (ties: later last order, then smaller id)."""
    w = Window.partitionBy("user_id").orderBy(F.desc("number_of_orders"),
                                              F.desc("prod_max_order_num"), F.asc("product_id"))
    return (pair_features.where(F.col("product_id").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", "number_of_orders"))


def never_reordered_products(products: DataFrame, history: DataFrame) -> DataFrame:
    """Catalogue products never bought, or bought but never reordered."""
    per = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(_is_reorder()).alias("r"))
    joined = products.select("product_id", "product_name").join(per, "product_id", "left")
    return (joined.where(F.col("r").isNull() | (F.col("r") == 0))
            .select("product_id", "product_name",
                    F.when(F.col("n").isNull(), F.lit("never_bought"))
                    .otherwise(F.lit("never_reordered")).alias("status"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("lines")))


def normalized_name(name) -> F.Column:
    """Trimmed, inner white space runs collapsed to one space, lower-cased (Unicode rules)."""
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Products whose names match another product's apart from case and white space."""
    named = products.select("product_id", "product_name",
                            normalized_name("product_name").alias("normalized_name"))
    sizes = (named.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2))
    return (named.join(sizes, "normalized_name", "inner")
            .select("product_id", "product_name", "normalized_name", "group_size"))


def train_order_coverage(orders: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per train user: train lines, those whose product is already in the user's history."""
    train = (lines.where(F.col("product_id").isNotNull())
             .select("order_id", "product_id")
             .join(orders.where(F.col("eval_set") == "train").select("order_id", "user_id"),
                   "order_id", "inner"))
    seen = (history.where(F.col("product_id").isNotNull()).select("user_id", "product_id")
            .distinct().withColumn("seen", F.lit(1)))
    per = (train.join(seen, ["user_id", "product_id"], "left")
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("train_lines"),
                                   F.count("seen").alias("covered_lines")))
    return per.select("user_id", "train_lines", "covered_lines",
                      (F.col("train_lines") - F.col("covered_lines")).alias("first_time_lines"),
                      ratio("covered_lines", "train_lines").alias("coverage"))


_H = f"history AS ({HISTORY_SQL})"

PRODUCT_CATALOG_ENRICHED_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM products p LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""

REORDER_RATE_BY_DEPARTMENT_SQL = f"""
WITH {_H}, c AS (
  SELECT p.department_id, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE h.reordered = 1) AS BIGINT) AS reordered_lines
  FROM history h JOIN products p ON h.product_id = p.product_id GROUP BY p.department_id)
SELECT c.department_id, d.department, lines, reordered_lines,
       CAST(reordered_lines AS DOUBLE) / lines AS reorder_rate,
       CAST(lines AS DOUBLE) / sum(lines) OVER () AS line_share
FROM c LEFT JOIN departments d ON c.department_id = d.department_id
"""

REORDER_RATE_BY_AISLE_SQL = f"""
WITH {_H}, c AS (
  SELECT p.aisle_id, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE h.reordered = 1) AS BIGINT) AS reordered_lines,
         CAST(count(DISTINCT h.user_id) AS BIGINT) AS buyers
  FROM history h JOIN products p ON h.product_id = p.product_id GROUP BY p.aisle_id)
SELECT c.aisle_id, a.aisle, lines, reordered_lines,
       CAST(reordered_lines AS DOUBLE) / lines AS reorder_rate, buyers
FROM c LEFT JOIN aisles a ON c.aisle_id = a.aisle_id
"""

TOP_REORDERED_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {_H}, c AS (
  SELECT p.department_id, p.product_id, p.product_name,
         CAST(count(*) FILTER (WHERE h.reordered = 1) AS BIGINT) AS reordered_lines,
         CAST(count(*) AS BIGINT) AS lines
  FROM history h JOIN products p ON h.product_id = p.product_id
  WHERE p.department_id IS NOT NULL
  GROUP BY p.department_id, p.product_id, p.product_name), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_id
                 ORDER BY reordered_lines DESC, product_id) AS INTEGER) AS rank FROM c)
SELECT department_id, rank, product_id, product_name, reordered_lines, lines
FROM r WHERE rank <= 10
"""

ORDER_VOLUME_BY_DOW_HOUR_SQL = """
SELECT order_dow, order_hour_of_day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_orders GROUP BY order_dow, order_hour_of_day
"""

DAYS_SINCE_PRIOR_HISTOGRAM_SQL = """
WITH d AS (SELECT CAST(trunc(days_since_prior) AS BIGINT) AS day FROM user_orders
           WHERE days_since_prior IS NOT NULL AND NOT isnan(days_since_prior))
SELECT day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM d GROUP BY day
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (
  SELECT o.order_id, CAST(count(l.order_id) AS BIGINT) AS basket_size
  FROM user_orders o LEFT JOIN order_products l ON o.order_id = l.order_id
  WHERE o.eval_set IN ('prior', 'train') GROUP BY o.order_id)
SELECT basket_size, CAST(count(*) AS BIGINT) AS orders FROM s GROUP BY basket_size
"""

REORDER_RATE_BY_CART_POSITION_SQL = f"""
WITH {_H}
SELECT add_to_cart_order, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / count(*) AS reorder_rate
FROM history GROUP BY add_to_cart_order
"""

FIRST_ORDER_TOP_PRODUCTS_SQL = f"""
WITH {_H}, c AS (
  SELECT product_id, CAST(count(DISTINCT user_id) AS BIGINT) AS first_buyers
  FROM history WHERE order_number = 1 AND product_id IS NOT NULL GROUP BY product_id), r AS (
  SELECT CAST(row_number() OVER (ORDER BY first_buyers DESC, product_id) AS INTEGER) AS rank,
         product_id, first_buyers FROM c)
SELECT * FROM r WHERE rank <= 20
"""

ORDER_NUMBER_RETENTION_SQL = """
WITH m AS (SELECT user_id, max(order_number) AS m FROM user_orders GROUP BY user_id),
n AS (SELECT range AS n FROM range(1, (SELECT max(order_number) FROM user_orders) + 1)),
c AS (SELECT n, CAST((SELECT count(*) FROM m WHERE m.m >= n.n) AS BIGINT) AS users FROM n)
SELECT CAST(n AS BIGINT) AS order_number, users,
       CAST(users AS DOUBLE) / (SELECT count(*) FROM m WHERE m >= 1) AS retention
FROM c
"""

REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL = f"""
WITH {_H}, d AS (
  SELECT CASE WHEN isnan(days_since_prior) THEN NULL
              ELSE CAST(trunc(days_since_prior) AS BIGINT) END AS day, reordered FROM history)
SELECT day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / count(*) AS reorder_rate
FROM d GROUP BY day
"""

HOURLY_LINE_ARRIVALS_SQL = """
WITH a AS (SELECT file_id, min(event_time) AS t FROM landing_files GROUP BY file_id)
SELECT CAST(date_trunc('hour', timezone('UTC', a.t)) AS TIMESTAMP) AS hour,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT l.file_id) AS BIGINT) AS files
FROM order_products l JOIN a ON l.file_id = a.file_id GROUP BY 1
"""

USER_ORDER_TIMELINE_SQL = """
SELECT order_id, user_id, order_number,
       sum(CASE WHEN days_since_prior IS NULL OR isnan(days_since_prior) THEN 0.0
                ELSE days_since_prior END)
         OVER (PARTITION BY user_id ORDER BY order_number, order_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS days_since_first_order
FROM user_orders
"""

PRODUCT_REPURCHASE_INTERVAL_SQL = f"""
WITH {_H}, t AS ({USER_ORDER_TIMELINE_SQL}),
p AS (SELECT DISTINCT h.user_id, h.order_id, h.order_number, h.product_id
      FROM history h WHERE h.product_id IS NOT NULL),
g AS (SELECT p.product_id, t.days_since_first_order - lag(t.days_since_first_order)
             OVER (PARTITION BY p.user_id, p.product_id ORDER BY p.order_number, p.order_id)
             AS interval
      FROM p JOIN t ON p.order_id = t.order_id)
SELECT product_id, CAST(count(*) AS BIGINT) AS n_intervals, avg(interval) AS mean_interval_days
FROM g WHERE interval IS NOT NULL GROUP BY product_id
"""

USER_TOP_PRODUCTS_SQL = f"""
WITH {_H}, c AS (
  SELECT user_id, product_id, CAST(count(*) AS BIGINT) AS number_of_orders,
         max(order_number) AS hi
  FROM history WHERE product_id IS NOT NULL GROUP BY user_id, product_id), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                 ORDER BY number_of_orders DESC, hi DESC, product_id) AS INTEGER) AS rank FROM c)
SELECT user_id, rank, product_id, number_of_orders FROM r WHERE rank <= 10
"""

NEVER_REORDERED_PRODUCTS_SQL = f"""
WITH {_H}, c AS (
  SELECT product_id, count(*) AS n, count(*) FILTER (WHERE reordered = 1) AS r
  FROM history GROUP BY product_id)
SELECT p.product_id, p.product_name,
       CASE WHEN c.n IS NULL THEN 'never_bought' ELSE 'never_reordered' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS lines
FROM products p LEFT JOIN c ON p.product_id = c.product_id
WHERE c.r IS NULL OR c.r = 0
"""

DUPLICATE_PRODUCT_NAMES_SQL = r"""
WITH n AS (
  SELECT product_id, product_name,
         lower(regexp_replace(
           regexp_replace(product_name, '^[\pZ\t\n\v\f\r\x{85}]+|[\pZ\t\n\v\f\r\x{85}]+$', '', 'g'),
           '[\pZ\t\n\v\f\r\x{85}]+', ' ', 'g')) AS normalized_name
  FROM products), g AS (
  SELECT normalized_name, count(*) AS group_size FROM n GROUP BY normalized_name)
SELECT n.product_id, n.product_name, n.normalized_name, CAST(g.group_size AS BIGINT) AS group_size
FROM n JOIN g ON n.normalized_name = g.normalized_name WHERE g.group_size >= 2
"""

TRAIN_ORDER_COVERAGE_SQL = f"""
WITH {_H}, t AS (
  SELECT o.user_id, l.product_id FROM order_products l JOIN user_orders o ON l.order_id = o.order_id
  WHERE o.eval_set = 'train' AND l.product_id IS NOT NULL),
s AS (SELECT DISTINCT user_id, product_id FROM history WHERE product_id IS NOT NULL),
c AS (SELECT t.user_id, CAST(count(*) AS BIGINT) AS train_lines,
             CAST(count(s.product_id) AS BIGINT) AS covered_lines
      FROM t LEFT JOIN s ON t.user_id = s.user_id AND t.product_id = s.product_id
      GROUP BY t.user_id)
SELECT user_id, train_lines, covered_lines, train_lines - covered_lines AS first_time_lines,
       CAST(covered_lines AS DOUBLE) / train_lines AS coverage
FROM c
"""
