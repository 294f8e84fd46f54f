"""The matrix and its labels: each wide row moves as seldom as possible, and no label is lost or doubled."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry import jobs
from basketry.operators import datasets
from tests.test_plans import plan_of


def test_matrix_reads_its_pairs_from_parquet(spark, scratch):
    orders = spark.range(20).select(
        F.col("id").alias("order_id"), (F.col("id") % 4).alias("user_id"), F.lit("prior").alias("eval_set"), (F.col("id") / 4 + 1).cast("int").alias("order_number"),
        F.lit(1).alias("order_dow"), F.lit(9).alias("order_hour_of_day"), F.lit(7.0).alias("days_since_prior"))
    lines = spark.range(60).select((F.col("id") % 20).alias("order_id"), (F.col("id") % 3).alias("product_id"),
                                   F.lit(1).alias("add_to_cart_order"), F.lit(0).alias("reordered"))
    orders.write.parquet(f"{scratch}/user_orders.parquet")
    lines.write.parquet(f"{scratch}/order_products.parquet")
    matrix = jobs.feature_matrix(spark, scratch)
    assert "ExistingRDD" not in plan_of(matrix)
    assert matrix.count() == 12


def test_labels_come_to_the_rows_of_their_user(spark):
    rows = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (1, None, "c"), (2, 10, "d"), (3, 10, "e")], "user_id long, product_id long, x string")
    labels = spark.createDataFrame([(1, 10, 1), (1, 10, 0), (1, None, 1), (2, 10, None), (2, 12, 1), (4, 10, 1)],
                                   "user_id long, product_id long, reordered int")
    labelled = datasets.attach_label(rows.repartition(5, "user_id").hint("merge"), labels, 5)
    assert "hashpartitioning(user_id" in plan_of(labelled)
    assert not [line for line in plan_of(labelled).splitlines() if "hashpartitioning" in line and "product_id" in line]
    assert sorted(labelled.select("x", F.coalesce("reordered", F.lit(-1))).collect()) == [
        ("a", 0), ("a", 1), ("b", -1), ("c", -1), ("d", -1), ("e", -1)]
