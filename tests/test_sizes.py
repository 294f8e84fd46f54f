"""The rows of one task stay bounded however many lines a table holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions import sizing
from basketry.operators import features, history


@pytest.fixture()
def tables(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    orders = spark.range(1000).select(
        F.col("id").alias("order_id"), (F.col("id") % 200).alias("user_id"), F.lit("prior").alias("eval_set"), (F.col("id") / 200 + 1).cast("int").alias("order_number"),
        F.lit(1).alias("order_dow"), F.lit(9).alias("order_hour_of_day"), F.lit(7.0).alias("days_since_prior"))
    lines = spark.range(4000).select(
        (F.col("id") % 1000).alias("order_id"), (F.col("id") % 7).alias("product_id"), F.lit(1).alias("add_to_cart_order"), F.lit(0).alias("reordered"))
    return orders, lines



def test_history_and_pairs_spread_over_more_tasks_as_lines_grow(spark, tables):
    orders, lines = tables
    tasks = sizing.tasks_for(lines)
    assert tasks == 40
    hist = history.purchase_history(orders, lines, tasks)
    assert hist.count() == 4000
    assert hist.rdd.getNumPartitions() == tasks
    pairs = features.pair_stats(hist, tasks)
    assert pairs.rdd.getNumPartitions() == tasks
    assert sorted(pairs.collect()) == sorted(features.pair_stats(history.purchase_history(orders, lines)).collect())


def test_small_tables_keep_the_partitions_of_the_session(spark, tables):
    assert sizing.tasks_for(tables[1].limit(5)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
