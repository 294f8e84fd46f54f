"""A five-user order history with hand-computed feature values.

All rows are made up for the tests:

* user 1 trains, has fractional gaps and buys a new product in the target order;
* user 2 is a test user;
* user 3 has one prior order, so the reorder ratio divides by zero;
* user 4 has no target order; user 5 has no history;
* order 999 does not exist, so its line is an orphan.
"""

from __future__ import annotations

from basketry import schemas

ORDERS = [
    (101, 1, "prior", 1, 0, 8, None),
    (102, 1, "prior", 2, 0, 20, 7.5),
    (103, 1, "prior", 3, 4, 18, 10.9),
    (104, 1, "train", 4, 2, 18, 5.0),
    (201, 2, "prior", 1, 1, 9, None),
    (202, 2, "prior", 2, 3, 9, 30.0),
    (203, 2, "test", 3, 6, 9, 3.0),
    (301, 3, "prior", 1, 5, 7, None),
    (302, 3, "train", 2, 5, 7, 0.0),
    (401, 4, "prior", 1, 2, 23, None),
    (501, 5, "train", 1, 3, 0, None),
]

# (order_id, product_id, add_to_cart_order, reordered, file_id)
LINES = [
    (101, 10, 1, 0, 1), (101, 20, 2, 0, 1), (102, 10, 1, 1, 1), (102, 30, 2, 0, 1),
    (103, 20, 1, 1, 1), (103, 10, 2, 1, 1), (201, 10, 1, 0, 1), (202, 40, 1, 0, 1),
    (202, 10, 2, 1, 1), (301, 20, 1, 0, 1), (401, 30, 1, 0, 1),
    (104, 10, 1, 1, 2), (104, 40, 2, 0, 2), (302, 20, 1, 1, 2), (501, 10, 1, 0, 2),
    (999, 10, 1, 0, 2),
]

PRODUCTS = [(10, "Pear", 1, 1), (20, "Milk, whole", 2, 2), (30, "Crème fraîche", 2, 2),
            (40, "Lime", 1, 1)]
AISLES = [(1, "fruit"), (2, "chilled")]
DEPARTMENTS = [(1, "produce"), (2, "dairy")]

LINES_SCHEMA = ("order_id bigint, product_id bigint, add_to_cart_order int, reordered int, "
                "file_id bigint")

# Expected values; fractions are unrounded doubles.
USER_CADENCE = {1: (4, 22, 22 / 3), 2: (3, 33, 16.5), 3: (2, 0, 0.0), 4: (1, None, None),
                5: (1, None, None)}
USER_BASKET = {1: (6, 3, 0.75), 2: (3, 2, 0.5), 3: (1, 1, None), 4: (1, 1, None)}
USER_PRODUCT = {(1, 10): (3, 1, 3, 1.33), (1, 20): (2, 1, 3, 1.5), (1, 30): (1, 2, 2, 2.0),
                (2, 10): (2, 1, 2, 1.5), (2, 40): (1, 2, 2, 1.0), (3, 20): (1, 1, 1, 1.0),
                (4, 30): (1, 1, 1, 1.0)}
PRODUCT = {10: (5, 3, 2, 2), 20: (3, 1, 2, 1), 30: (2, 0, 2, 0), 40: (1, 0, 1, 0)}
# (eval_set, reordered, F1..F7)
ADVANCED = {
    (1, 10): ("train", 1, 1.0, 2.5, 0.6, 1.5, 0.75, 1, 0.75),
    (1, 20): ("train", None, 0.5, 1.5, 1 / 3, 1.5, 0.5, 1, 0.5),
    (1, 30): ("train", None, 0.0, 1.0, 0.0, 1.5, 0.25, 2, 1 / 3),
    (2, 10): ("test", None, 1.0, 2.5, 0.6, 1.0, 2 / 3, 1, 2 / 3),
    (2, 40): ("test", None, 0.0, 1.0, 0.0, 1.0, 1 / 3, 1, 0.5),
    (3, 20): ("train", 1, 0.5, 1.5, 1 / 3, 0.5, 0.5, 1, 0.5),
}


def frames(spark, orders=ORDERS, lines=LINES):
    """(orders, lines, products, aisles, departments) as DataFrames."""
    return (spark.createDataFrame(orders, schemas.ORDERS),
            spark.createDataFrame(lines, LINES_SCHEMA),
            spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
            spark.createDataFrame(AISLES, schemas.AISLES),
            spark.createDataFrame(DEPARTMENTS, schemas.DEPARTMENTS))


def write_tables(spark, folder: str, orders=ORDERS, lines=LINES) -> str:
    """Store the fixture as ``<folder>/<table>.parquet``, the layout jobs read."""
    o, l, p, a, d = frames(spark, orders, lines)
    for name, df in (("user_orders", o), ("order_products", l), ("products", p),
                     ("aisles", a), ("departments", d)):
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
