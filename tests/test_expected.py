"""Analytics and quality reports against values worked out by hand from a few rows.

The first group uses the five-user history of ``tests.fixtures``; the second has rows of its
own, made up to hold NULLs, repeats, ties and boundary values.
"""

from __future__ import annotations

import datetime as dt

import pytest

from basketry import schemas
from basketry.operators import (datasets, drift, exports, history, insights, reports,
                                repurchase)
from basketry.sources import landing
from tests import fixtures as fx
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def t(spark):
    orders, lines, products, aisles, departments = fx.frames(spark)
    return {"o": orders, "l": lines, "p": products, "a": aisles, "d": departments,
            "h": history.purchase_history(orders, lines).checkpoint()}


def test_names_that_differ_in_case_and_space(spark):
    products = spark.createDataFrame([(1, " Green  Tea", 1, 1), (2, "GREEN TEA ", 1, 1), (3, "Greentea", 1, 1), (4, "ÉCLAIR", 1, 1), (5, "éclair", 1, 1)],
                                     schemas.PRODUCTS)
    assert rows_of(insights.duplicate_product_names(products).collect()) == rows_of([
        (1, " Green  Tea", "green tea", 2), (2, "GREEN TEA ", "green tea", 2), (4, "ÉCLAIR", "éclair", 2), (5, "éclair", "éclair", 2)])


def test_features_and_label_part_ways(spark):
    rows = spark.createDataFrame([(1, 0.5), (0, None)], "reordered int, up_order_rate double")
    x, y = datasets.split_features_label(rows)
    assert (x.columns, y.columns) == (["up_order_rate"], ["reordered"])
    assert rows_of(x.collect()) == rows_of([(0.5,), (None,)]) and rows_of(y.collect()) == [(0,), (1,)]


def test_products_due_at_their_usual_interval(spark):
    gaps = [("prior", None), ("prior", 5.9), ("prior", 2.0), ("prior", float("nan")), ("test", 3.0)]
    orders = spark.createDataFrame([(i, 1, kind, i, 0, 0, gap) for i, (kind, gap) in enumerate(gaps, 1)], schemas.ORDERS)
    bought = {10: [1, 2, 2], 20: [2, 3], 30: [1, 3], 40: [1, 1], None: [1, 2], 50: [3, 4]}
    lines = spark.createDataFrame([(o, p, 1, 0, 1) for p, held in bought.items() for o in held], fx.LINES_SCHEMA)
    due = repurchase.products_due_for_reorder(orders, history.purchase_history(orders, lines))
    assert rows_of(due.collect()) == rows_of([(1, 10, 2, 5.0, 5), (1, 20, 2, 2.0, 3), (1, 50, 2, 0.0, 3)])


def test_files_left_in_the_landing_folder(spark):
    bucket, key = landing.WATCHED_BUCKET, "data_csv/order_products/"
    made, gone = "ObjectCreated:Put", "ObjectRemoved:Delete"
    notices = [(1, bucket, key + "a", made, 1), (1, bucket, key + "a", made, 1), (2, bucket, key + "a", made, 2),
               (3, bucket, key + "b", made, 1), (4, bucket, key + "b", gone, 1), (5, bucket, key + "c", gone, 1),
               (6, bucket, key + "c", made, 3), (7, bucket + "-backup", key + "d", made, 1), (8, bucket, key.upper() + "e", made, 1),
               (9, bucket, key + "a", "ObjectTagging:Put", 9)]
    notices = spark.createDataFrame([(*n[:4], dt.datetime(2026, 3, n[4])) for n in notices],
                                    "file_id long, bucket string, object_key string, event_name string, event_time timestamp")
    lines = spark.createDataFrame([(f, None, 1, 0, f) for f in range(1, 10)] * 2, fx.LINES_SCHEMA)
    assert rows_of(landing.present_order_lines(lines, notices).collect()) == [(2, None, 1, 0)] * 2 + [(6, None, 1, 0)] * 2


def test_changes_between_exports(spark):
    written = [(7, 1), (3, 2), (5, 2), (1, 4)]
    files = spark.createDataFrame([(e, dt.datetime(2026, 3, day)) for e, day in written], "export_id long, written_at timestamp")
    nan = float("nan")
    held = [(7, 1, "prior", nan), (7, 1, "prior", nan), (7, 2, "test", None), (7, 3, "test", 1.0),
            (3, 1, "prior", nan), (3, 2, "test", None), (3, 2, "test", 2.0), (3, 4, "test ", 1.0), (1, 4, "test", 1.0)]
    rows = spark.createDataFrame(held, "export_id long, order_id long, eval_set string, days_since_prior double")
    assert rows_of(exports.order_export_changes(files, rows).collect()) == rows_of([
        (7, 1, "added"), (7, 2, "added"), (7, 3, "added"), (3, 2, "changed"), (3, 3, "withdrawn"), (3, 4, "added"),
        (5, 1, "withdrawn"), (5, 2, "withdrawn"), (5, 4, "withdrawn"), (1, 4, "added")])


def test_drift_of_features(spark):
    rows = [("train", 1.0, 1), ("train", 2.0, None), ("train", 2.0, 1), ("train", None, 1), ("test", 2.0, None), ("test", 3.0, None),
            ("prior", 9.0, 9), (None, 9.0, 9)]
    rows = spark.createDataFrame(rows, "eval_set string, a double, b int")
    assert rows_of(drift.train_test_feature_drift(rows, ["a", "b"]).collect()) == rows_of([("a", 3, 2, 1, 0, 0.5), ("b", 3, 0, 1, 2, None)])
    assert rows_of(drift.train_test_feature_drift(rows.limit(0), ["a"]).collect()) == [("a", 0, 0, 0, 0, None)]
