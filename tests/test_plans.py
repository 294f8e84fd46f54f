"""Physical plans: filters reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

import pytest

from basketry import jobs
from tests.conftest import data_dir

BATCH_JOBS = [
    jobs.user_cadence, jobs.user_basket, jobs.user_product_features, jobs.product_features,
    jobs.purchase_sequence, jobs.advanced_features, jobs.user_unique_products,
    jobs.reorder_rate_by_department, jobs.reorder_rate_by_aisle, jobs.train_order_coverage,
    jobs.order_line_quality_by_file, jobs.hourly_line_arrivals, jobs.product_repurchase_interval,
    jobs.similar_user_pairs, jobs.frequent_itemsets, jobs.duplicate_product_names,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_prior_filter_reaches_the_orders_scan(spark):
    plan = plan_of(jobs.user_basket(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(eval_set), EqualTo(eval_set,prior)" in plan


def test_history_reads_only_needed_line_columns(spark):
    plan = plan_of(jobs.product_features(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "order_products.parquet" in line]
    assert scans and all("file_id" not in s.split("ReadSchema")[1] for s in scans)


def test_roll_up_needs_no_window_or_distinct(spark):
    for job in (jobs.product_features, jobs.user_basket):
        plan = plan_of(job(spark, data_dir("sf0.001")))
        assert "Window" not in plan
        assert "count(distinct" not in plan.lower()


def test_counted_product_table_is_broadcast(spark):
    from basketry.operators import features, history
    from basketry.sources.tables import TableFolder
    t = TableFolder(spark, data_dir("sf0.001"))
    pairs = features.pair_stats(history.purchase_history(t.orders, t.order_products))
    products = features.product_features_from_pairs(pairs)
    big = features.feature_matrix(pairs, features.user_cadence(t.orders),
                                  features.user_basket_from_pairs(pairs), products,
                                  product_rows_limit=0)
    small = features.feature_matrix(pairs, features.user_cadence(t.orders),
                                    features.user_basket_from_pairs(pairs), products,
                                    product_rows_limit=1_000_000)
    hint = "ResolvedHint (strategy=broadcast)"
    assert hint in small._jdf.queryExecution().analyzed().toString()
    assert hint not in big._jdf.queryExecution().analyzed().toString()
