"""Catalogue names that differ by very few characters.

Of three pieces of a name, two edits leave one as it is, and move it by two places at most.
All pieces go into an index under the name's length; every name is looked up in it with
its own substrings at those places, and only what is found is compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.insights import normalized_name

#: Most edits, and one piece more than that.
EDITS = 2
PIECES = EDITS + 1


def _piece(size: str, part: str, shift: str = "0") -> str:
    """SQL for ``name`` at the place of a part of a name ``size`` long, moved by ``shift``."""
    start = f"({part} * {size} DIV {PIECES})"
    return f"substring(name, CAST({start} + {shift} + 1 AS INT), CAST((({part} + 1) * {size} DIV {PIECES}) - {start} AS INT))"


def similar_names(names: DataFrame) -> DataFrame:
    """``name, other, distance``: all pairs of the distinct ``name`` values at most ``EDITS`` edits apart, name < other."""
    parts = f"sequence(0, {PIECES - 1})"
    index = names.select(F.col("name").alias("other"), F.expr(
        f"inline(transform({parts}, i -> struct(char_length(name) AS size, i AS part, {_piece('char_length(name)', 'i')} AS piece)))"))
    # Shorter or equally long names are found from the longer one.
    looked_up = F.expr(f"""inline(array_distinct(flatten(transform(sequence(greatest(0, char_length(name) - {EDITS}), char_length(name)), l ->
        flatten(transform({parts}, i -> transform(
            filter(sequence(-{EDITS}, {EDITS}), d -> (i * l DIV {PIECES}) + d >= 0 AND ((i + 1) * l DIV {PIECES}) + d <= char_length(name)),
            d -> struct(l AS size, i AS part, {_piece('l', 'i', 'd')} AS piece))))))))""")
    pairs = (names.select("name", looked_up).join(index, ["size", "part", "piece"]).where("name <> other")
             .select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other")).distinct())
    return pairs.withColumn("distance", F.levenshtein("name", "other", EDITS)).where("distance >= 0")


def similar_product_names(products: DataFrame) -> DataFrame:
    """``product_a, product_b, distance``: products whose names are at most two edits apart.

    Case and white space at the ends or in runs do not count. An edit adds, drops or replaces
    one character. Names are compared once, however many products share them.
    """
    named = products.select("product_id", normalized_name("product_name").alias("name")).where("name IS NOT NULL").checkpoint()
    a = named.select(F.col("product_id").alias("a"), "name")
    b = named.select(F.col("product_id").alias("b"), F.col("name").alias("other"))
    apart = a.join(similar_names(named.select("name").distinct()), "name").join(b, "other")
    equal = a.join(b, F.col("name") == F.col("other")).where("a < b").withColumn("distance", F.lit(0))
    return (apart.select("a", "b", "distance").unionByName(equal.select("a", "b", "distance"))
            .select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"), "distance"))
