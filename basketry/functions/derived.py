"""Column expressions shared by the feature and dataset operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Division is ``try_divide``: a zero or NULL divisor gives NULL instead of an
error under ANSI mode (a user whose only history is order 1 has no later
lines to divide by).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def round_half_up(value, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (41/40 -> 1.03)."""
    return F.round(_col(value), places)


def whole_days(days) -> Column:
    """A day gap truncated toward zero to a ``bigint``; NULL and NaN become NULL."""
    c = _col(days)
    return F.when(~F.isnan(c), c).try_cast("bigint")


def present(days) -> Column:
    """A day gap with NaN turned into NULL, so aggregates skip it."""
    c = _col(days)
    return F.when(~F.isnan(c), c)


# share of a product's buyers who bought it a second time.
def prod_reorder_probability() -> Column:
    return ratio("seq_is_two", "seq_is_one")


# purchases of a product per buyer.
def prod_reorder_times() -> Column:
    return F.lit(1.0) + ratio("sum_reordered", "seq_is_one")


# share of a product's sales that are reorders.
def prod_reorder_ratio() -> Column:
    return ratio("sum_reordered", "num_product_ordered")


# lines per order for the user (the order count includes the target order).
def user_average_basket() -> Column:
    return ratio("num_product_bought", "max_order_number")


# share of the user's orders that held the product.
def up_order_rate() -> Column:
    return ratio("number_of_orders", "max_order_number")


# orders since the user last bought the product.
def up_orders_since_last_order() -> Column:
    return (F.col("max_order_number") - F.col("prod_max_order_num")).cast("bigint")


# purchase rate since the product's first order.
def up_order_rate_since_first_order() -> Column:
    return ratio("number_of_orders",
                 F.col("max_order_number") - F.col("prod_min_order_num") + F.lit(1))


DERIVED = {
    "prod_reorder_probability": prod_reorder_probability,
    "prod_reorder_times": prod_reorder_times,
    "prod_reorder_ratio": prod_reorder_ratio,
    "user_average_basket": user_average_basket,
    "up_order_rate": up_order_rate,
    "up_orders_since_last_order": up_orders_since_last_order,
    "up_order_rate_since_first_order": up_order_rate_since_first_order,
}


# Seed and share of the reproducible train/validation split.
SPLIT_SEED = 41
SPLIT_TRAIN_SHARE = 0.8


def split_bucket(seed: int, *keys) -> Column:
    """A number in [0, 2^32) from the first 8 hex digits of md5('seed:k1:k2...').

    It depends only on the keys, so a row lands on the same side of the split
    however the data is partitioned or ordered.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), _col(k).cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_train_share(seed: int = SPLIT_SEED, share: float = SPLIT_TRAIN_SHARE, *keys) -> Column:
    """True when the key hash falls below ``share * 2^32``."""
    return split_bucket(seed, *keys) < F.lit(share * 2.0 ** 32)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
