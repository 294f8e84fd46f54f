"""Boundary cases: old and late deliveries, limits met exactly, large ids, long chains."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketry.operators import graph

DAY = 86_400


def put(folder: str, name: str, text: str, age_days: float) -> None:
    """A delivered file, made up for the test, last changed so many days ago."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    at = 1_780_000_000 - age_days * DAY
    os.utime(path, (at, at))


def test_long_chain_is_one_component(spark):
    n = 600  # products linked in a row, in shuffled order of ids
    place = [i * 7 % n for i in range(n)]
    edges = spark.createDataFrame(list(zip(place, place[1:], strict=False)), "src long, dst long")
    got = graph.connected_components(edges.unionByName(edges.selectExpr("dst src", "src dst"))).collect()
    assert len(got) == n and {(r.component_id, r.component_size) for r in got} == {(0, n)}


def test_capped_pagerank_raises(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 5.0), (3, 2, 5.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        graph.pagerank(edges, max_rounds=2)


def test_sales_are_not_shuffled_once_per_level(spark):
    from basketry.operators.levels import sales_by_all_levels
    history = spark.createDataFrame([(1, 1, 2, 3, 10), (2, 1, 2, 4, 10), (3, 2, 2, 3, 11)],
                                    "order_id long, user_id long, order_dow long, order_hour_of_day long, product_id long")
    products = spark.createDataFrame([(10, 1, 1), (11, 1, 2)], "product_id long, department_id long, aisle_id long")
    sales = sales_by_all_levels(history, products)
    plan = sales._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "_level" in line]
    assert shuffles and not [line for line in shuffles if "user_id" in line or "order_id" in line]
    total = sales.where("product_level = 'all' AND time_level = 'all'").head()
    assert (total.lines, total.orders, total.buyers) == (3, 3, 2)
