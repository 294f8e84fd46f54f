"""Schemas of the base tables and column lists of the derived ones."""

from __future__ import annotations

from pyspark.sql import types as T

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior", T.DoubleType()),
])

ORDER_PRODUCTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

# Schema of each raw delivery, keyed by the folder name it lands under.
BASE_SCHEMAS = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_products": ORDER_PRODUCTS,
}

# Tables replaced by each new delivery, as opposed to order_products,
# whose deliveries add up.
SNAPSHOT_TABLES = ("aisles", "departments", "products")

HISTORY_COLUMNS = [
    "order_id", "user_id", "eval_set", "order_number", "order_dow",
    "order_hour_of_day", "days_since_prior", "product_id",
    "add_to_cart_order", "reordered",
]

USER_CADENCE_COLUMNS = ["max_order_number", "sum_days_prior", "avg_days_prior"]
USER_BASKET_COLUMNS = ["num_product_bought", "num_distinct_product_bought", "reordered_ratio"]
PAIR_COLUMNS = ["number_of_orders", "prod_min_order_num", "prod_max_order_num", "seq_add_to_order"]
PRODUCT_COLUMNS = ["num_product_ordered", "sum_reordered", "seq_is_one", "seq_is_two"]

# Product counts that feed the derived ratios but are not model inputs.
HELPER_COUNTS = ["sum_reordered", "seq_is_one", "seq_is_two"]

# Features 1-11 as they sit in the matrix, then the seven derived ones.
BASE_FEATURES = PAIR_COLUMNS + USER_CADENCE_COLUMNS + USER_BASKET_COLUMNS + ["num_product_ordered"]
DERIVED_FEATURES = [
    "prod_reorder_probability", "prod_reorder_times", "prod_reorder_ratio",
    "user_average_basket", "up_order_rate", "up_orders_since_last_order",
    "up_order_rate_since_first_order",
]
MODEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES

MATRIX_COLUMNS = ["user_id", "product_id"] + BASE_FEATURES + HELPER_COUNTS
ADVANCED_COLUMNS = ["user_id", "product_id"] + BASE_FEATURES + ["eval_set", "reordered"] + DERIVED_FEATURES
MODEL_DATASET_COLUMNS = ["dataset", "user_id", "product_id", "eval_set", "reordered"] + MODEL_FEATURES
TEST_ID_COLUMNS = ["product_id", "user_id", "eval_set", "reordered"]
LABEL = "reordered"
