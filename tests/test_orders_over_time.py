"""Header versions, waits for the next purchase, close names and order streams on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from basketry import schemas
from basketry.operators import exports, names, repurchase, sequences
from tests import fixtures as fx
from tests.conftest import rows_of


def test_the_export_in_force_when_a_file_lands(spark):
    rng, start = random.Random(1), dt.datetime(2026, 3, 1)
    minute = lambda m: start + dt.timedelta(minutes=m)
    files = [(i, minute(rng.randrange(0, 600, 10))) for i in range(80)] + [(80, start - dt.timedelta(days=9)), (81, start + dt.timedelta(days=9))]
    # Several arrive at once or were written at once, and some arrive long after newer ones.
    given = [(i, minute(rng.randrange(0, 600, 30)), minute(rng.randrange(20, 600, 20))) for i in range(25)]
    got = exports.in_force(spark.createDataFrame(files, "file_id long, landed_at timestamp"),
                           spark.createDataFrame(given, "export_id long, written_at timestamp, arrived_at timestamp"))
    best = lambda at: max(((w, i) for i, w, a in given if a <= at), default=(None, None))[1]
    assert {r.file_id: r.export_id for r in got.collect()} == {f: best(at) for f, at in files}


def test_waits_for_the_next_purchase_with_ties_and_cut_off_ones(spark):
    # Gaps in days between a user's orders; the product is in the marked ones.
    users = {1: [(0, 1), (5, 1), (5, 0)], 2: [(0, 1), (5, 1)], 3: [(0, 1), (3, 0)], 4: [(0, 1), (9, 1)], 5: [(0, 1)]}
    orders = [(10 * u + n, u, "prior", n, 0, 0, float(gap)) for u, own in users.items() for n, (gap, _) in enumerate(own, 1)]
    lines = [(10 * u + n, 7, 1, 0, 1) for u, own in users.items() for n, (_, held) in enumerate(own, 1) if held for _ in range(2)]
    orders.append((15, 1, "train", 4, 0, 0, 30.0))  # after the last prior order, so it ends no wait and cuts none off
    o, l = spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(lines, fx.LINES_SCHEMA)
    from basketry.operators.history import purchase_history
    got = repurchase.repurchase_survival_curve(o, purchase_history(o, l)).collect()
    # Waits: ended after 5, 5 and 9 days; cut off after 0, 0, 0, 3 and 5.
    assert rows_of(got) == rows_of([(7, 5, 4, 2, 0.5), (7, 9, 1, 1, 0.0)])


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_close_names_are_found(spark):
    rng = random.Random(4)
    found = {"", "a", "é", "ab", "日本", "日本語", "abc", "xyz", "x" * 230, "x" * 228 + "éx"}
    for base in ("organic milk", "crème", "abcd", "pear " * 40):
        for _ in range(30):
            name = list(base)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(name) + 1)
                name[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "z", "a"])
            found.add("".join(name))
    rows = spark.createDataFrame([(n,) for n in found], "name string")
    got = {(r.name, r.other): r.distance for r in names.similar_names(rows).collect()}
    expected = {tuple(sorted((a, b), key=lambda s: s.encode())): d for a, b in itertools.combinations(found, 2) if (d := distance(a, b)) <= 2}
    assert got == expected


def test_products_with_equal_and_close_names(spark):
    products = [(1, "Pear", 1, 1), (2, " pear ", 1, 1), (3, "Pears", 1, 1), (4, "Peach", 1, 1), (5, "Beer", 1, 1)]
    got = names.similar_product_names(spark.createDataFrame(products, schemas.PRODUCTS)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 0), (1, 3, 1), (1, 4, 2), (1, 5, 2), (2, 3, 1), (2, 4, 2), (2, 5, 2), (3, 4, 2)]


def test_sequences_need_a_later_order_for_each_product(spark):
    held = {1: [{1, 2}, {1}, {3}], 2: [{1}, {2}, {3}], 3: [{3}, {2}, {1}]}
    rows = [(10 * u + n, u, n, p) for u, own in held.items() for n, basket in enumerate(own) for p in basket for _ in range(2)]
    history = spark.createDataFrame(rows, "order_id long, user_id long, order_number long, product_id long")
    got = {tuple(r.products): r.users for r in sequences.product_purchase_sequences(history, min_support=0.0).collect()}
    expected: dict = {}
    for own in held.values():
        followed = {s for k in (2, 3) for later in itertools.combinations(own, k) for s in itertools.product(*later)}
        for s in followed:
            expected[s] = expected.get(s, 0) + 1
    assert got == expected
