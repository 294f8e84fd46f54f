"""Queries without a SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.operators import (features, history,
                                sketches)
from basketry.sources.tables import TableFolder
from tests.conftest import data_dir

SMALL = "sf0.01"


@pytest.fixture(scope="module")
def hist(spark):
    t = TableFolder(spark, data_dir(SMALL))
    return history.purchase_history(t.orders, t.order_products).cache()


def test_sketches_within_bounds(spark, hist):
    exact = {r["product_id"]: r["seq_is_one"] for r in
             features.product_features_from_pairs(features.pair_stats(hist)).collect()
             if r["product_id"] is not None}
    approx = {r["product_id"]: r["approx_buyers"] for r in
              sketches.approx_distinct_buyers_per_product(hist).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    n_pairs = hist.where("product_id is not null").select("user_id", "product_id").distinct().count()
    est = sketches.approx_distinct_pairs(hist).head()["approx_pairs"]
    assert abs(est - n_pairs) <= 0.02 * n_pairs
    lines = hist.where("product_id is not null")
    total = lines.count()
    counts = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    top = {r["product_id"]: r["approx_lines"] for r in sketches.approx_top_products(hist).collect()}
    assert all(p in top for p, c in counts.items() if c >= 0.01 * total)
    assert all(counts[p] >= 0.005 * total for p in top)
    assert all(abs(top[p] - counts[p]) <= 0.001 * total for p in top)


def test_basket_quantiles_rank_error(spark):
    t = TableFolder(spark, data_dir(SMALL))
    got = {r["p"]: r["basket_size"] for r in
           sketches.basket_size_quantiles(t.orders, t.order_products).collect()}
    sizes = sorted(r["n"] for r in t.order_products.join(
        t.orders.where("eval_set = 'prior'"), "order_id", "left_semi")
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(sizes)
    for p, v in got.items():
        lo = sizes[max(0, int((p - 0.01) * n) - 1)]
        hi = sizes[min(n - 1, int((p + 0.01) * n))]
        assert lo <= v <= hi, p


def test_segments_cover_every_user(spark):
    seg = jobs.user_segments(spark, data_dir("sf0.001"))
    assert seg.select("user_id").distinct().count() == seg.count()
    assert seg.where("segment is null").count() == 0


def test_random_split_is_disjoint_and_complete(spark):
    rows = jobs.random_train_validation_split(spark, data_dir("sf0.001"))
    adv = jobs.advanced_features(spark, data_dir("sf0.001")).where("eval_set = 'train'")
    cols = ["user_id", "product_id", "number_of_orders"]
    assert sorted(tuple(r) for r in rows.select(*cols).collect()) == \
        sorted(tuple(r) for r in adv.select(*cols).collect())
    share = rows.where("dataset = 'train'").count() / rows.count()
    assert 0.75 < share < 0.85
