"""Pieces of DuckDB text shared by the SQL statements that restate what queries return."""

from __future__ import annotations


def rounded_ratio(a: str, b: str, places: int) -> str:
    """DuckDB text for a/b (non-negative integers) rounded half up to ``places``.

    Integer arithmetic avoids binary ties: 41/40 to 2 places is 1.03, as in
    Spark's ``round``, where DuckDB's own ``round`` on the double gives 1.02.
    NULL when ``b`` is 0.
    """
    m = 10 ** places
    return (f"CASE WHEN ({b}) = 0 THEN NULL ELSE "
            f"CAST(((2 * {m} * ({a}) + ({b})) // (2 * ({b}))) AS DOUBLE) / {m} END")
