"""Streaming loads and live features: equal to batch results, also across restarts."""

from __future__ import annotations

import datetime as dt
import os

from basketry.operators import features, history
from basketry.plans import feature_build
from tests import fixtures as fx
from tests.conftest import rows_of

HEADER = "order_id,product_id,add_to_cart_order,reordered\n"


def deliver(folder: str, name: str, rows) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(",".join("" if v is None else str(v) for v in r) + "\n"
                                 for r in rows))


def test_incremental_refresh_matches_full_builds(spark, scratch):
    orders, lines, *_ = fx.frames(spark)
    first = lines.where("file_id = 1")
    second = lines.where("file_id = 2")
    r1 = feature_build.refresh_features(orders, first, f"{scratch}/r1", "incr_db")
    full1 = features.pair_stats(history.purchase_history(orders, first))
    assert rows_of(r1["user_product_features"].collect()) == rows_of(
        full1.select(*r1["user_product_features"].columns).collect())
    r2 = feature_build.refresh_features(orders, second, f"{scratch}/r2", "incr_db",
                                        previous_state=r1[feature_build.PAIR_STATE_TABLE])
    hist = history.purchase_history(orders, lines)
    t = features.feature_tables(orders, hist)
    full = features.feature_matrix(features.pair_stats(hist), t["user_cadence"],
                                   t["user_basket"], t["product_features"],
                                   product_rows_limit=None)
    assert rows_of(r2[feature_build.MATRIX_TABLE].collect()) == rows_of(full.collect())
