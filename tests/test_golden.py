"""Feature values on the hand-computed five-user history, and its edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import datasets, features, history, reports
from tests import fixtures as fx


@pytest.fixture(scope="module")
def base(spark):
    orders, lines, *_ = fx.frames(spark)
    return orders, lines, history.purchase_history(orders, lines)


def approx(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) < 1e-9
    return a == b


def test_history_drops_orphans_and_non_prior(base):
    _, _, hist = base
    assert hist.count() == 11
    assert hist.columns[:3] == ["order_id", "user_id", "eval_set"]
    assert hist.where("order_id = 999 or eval_set <> 'prior'").count() == 0


def test_user_cadence(base):
    orders, _, _ = base
    got = {r["user_id"]: (r["max_order_number"], r["sum_days_prior"], r["avg_days_prior"])
           for r in features.user_cadence(orders).collect()}
    assert got.keys() == fx.USER_CADENCE.keys()
    for k, v in fx.USER_CADENCE.items():
        assert all(approx(a, b) for a, b in zip(got[k], v)), k


def test_user_basket_both_forms(base):
    _, _, hist = base
    direct = {r[0]: tuple(r[1:]) for r in features.user_basket(hist).collect()}
    rolled = {r[0]: tuple(r[1:]) for r in
              features.user_basket_from_pairs(features.pair_stats(hist)).collect()}
    assert direct == rolled == fx.USER_BASKET


def test_user_product_features(base):
    _, _, hist = base
    got = {(r[0], r[1]): tuple(r[2:]) for r in features.user_product_features(hist).collect()}
    assert got == fx.USER_PRODUCT


def test_product_features_both_forms(base):
    _, _, hist = base
    direct = {r[0]: tuple(r[1:]) for r in features.product_features(hist).collect()}
    rolled = {r[0]: tuple(r[1:]) for r in
              features.product_features_from_pairs(features.pair_stats(hist)).collect()}
    assert direct == rolled == fx.PRODUCT


def test_advanced_features_and_datasets(spark, base):
    orders, lines, hist = base
    pairs = features.pair_stats(hist)
    t = features.feature_tables(orders, hist)
    matrix = features.feature_matrix(pairs, t["user_cadence"], t["user_basket"],
                                     t["product_features"], product_rows_limit=100)
    assert matrix.count() == 7
    adv = datasets.advanced_features(matrix, orders, lines)
    assert adv.count() == 6
    got = {(r["user_id"], r["product_id"]): r for r in adv.collect()}
    assert got.keys() == fx.ADVANCED.keys()
    derived = ["eval_set", "reordered", "prod_reorder_probability", "prod_reorder_times",
               "prod_reorder_ratio", "user_average_basket", "up_order_rate",
               "up_orders_since_last_order", "up_order_rate_since_first_order"]
    for k, expected in fx.ADVANCED.items():
        assert all(approx(got[k][c], e) for c, e in zip(derived, expected)), k
    rows = datasets.model_datasets(adv)
    counts = {r["dataset"]: r["count"] for r in rows.groupBy("dataset").count().collect()}
    assert counts.get("train", 0) + counts.get("validation", 0) == 4
    assert counts["test"] == 2
    assert rows.where("dataset <> 'test' and reordered is null").count() == 0
    assert rows.where("dataset <> 'test'").agg(F.sum("reordered")).head()[0] == 2


def test_cadence_report_sums_raw_gaps(base):
    orders, _, _ = base
    r1 = {r["user_id"]: (r["sum_days_prior"], r["avg_days_prior"])
          for r in reports.user_cadence_report(orders).collect()}
    assert r1[1] == (23, 7.8)
    assert r1[2] == (33, 16.5)


def test_repeated_line_counts_twice(spark):
    orders, lines, *_ = fx.frames(spark, lines=fx.LINES + [(301, 20, 1, 0, 3)])
    hist = history.purchase_history(orders, lines)
    pair = features.user_product_features(hist).where("user_id = 3 and product_id = 20").head()
    assert pair["number_of_orders"] == 2
    prod = features.product_features(hist).where("product_id = 20").head()
    assert prod["seq_is_two"] == 2
    rolled = features.product_features_from_pairs(features.pair_stats(hist)) \
        .where("product_id = 20").head()
    assert rolled["seq_is_two"] == 2


def test_rounding_ties_go_up(spark):
    # 40 lines of one pair whose cart positions sum to 41: mean 1.025 -> 1.03.
    orders = [(1, 1, "prior", 1, 0, 0, None)] + \
             [(100 + i, 1, "prior", 2 + i, 0, 0, 1.0) for i in range(40)]
    lines = [(100 + i, 7, 2 if i == 0 else 1, 1, 1) for i in range(40)]
    o, l, *_ = fx.frames(spark, orders=orders, lines=lines)
    got = features.user_product_features(history.purchase_history(o, l)).head()
    assert got["seq_add_to_order"] == 1.03


def test_second_target_order_doubles_rows(spark, base):
    orders, lines, *_ = fx.frames(spark, orders=fx.ORDERS + [(204, 2, "test", 4, 1, 1, 1.0)])
    hist = history.purchase_history(orders, lines)
    t = features.feature_tables(orders, hist)
    matrix = features.feature_matrix(features.pair_stats(hist), t["user_cadence"],
                                     t["user_basket"], t["product_features"],
                                     product_rows_limit=None)
    adv = datasets.advanced_features(matrix, orders, lines)
    assert adv.where("user_id = 2").count() == 4


def test_dirty_and_unknown_target_values(spark):
    orders = fx.ORDERS + [(601, 6, "prior", 1, 0, 0, None), (602, 6, "holdout", 2, 0, 0, 2.0),
                          (701, 7, "prior", 1, 0, 0, None), (702, 7, None, 2, 0, 0, 2.0)]
    lines = fx.LINES + [(601, 10, 1, 0, 3), (701, 10, 1, 0, 3)]
    o, l, *_ = fx.frames(spark, orders=orders, lines=lines)
    targets = {r["user_id"]: r["eval_set"] for r in history.target_orders(o).collect()}
    assert targets[6] == "holdout" and 7 not in targets
    hist = history.purchase_history(o, l)
    t = features.feature_tables(o, hist)
    matrix = features.feature_matrix(features.pair_stats(hist), t["user_cadence"],
                                     t["user_basket"], t["product_features"],
                                     product_rows_limit=None)
    adv = datasets.advanced_features(matrix, o, l)
    assert adv.where("user_id = 6").count() == 1
    assert datasets.model_datasets(adv).where("user_id = 6").count() == 0


def test_hash_split_is_partitioning_independent(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("user_id"),
                                     (F.col("id") % 97).alias("product_id"))
    a, _ = datasets.train_validation_split(df.repartition(1))
    b, _ = datasets.train_validation_split(df.repartition(7))
    ids_a = sorted(tuple(r) for r in a.collect())
    ids_b = sorted(tuple(r) for r in b.collect())
    assert ids_a == ids_b
    assert 0.77 < len(ids_a) / 5000 < 0.83


def test_split_bucket_matches_known_value(spark):
    from basketry.functions.derived import split_bucket
    v = spark.range(1).select(split_bucket(41, F.lit(1), F.lit(10)).alias("h")).head()["h"]
    assert v == 3952145184
