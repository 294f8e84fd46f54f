"""What changes from one full export of a table to the next, and which export held at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_export_changes(exports: DataFrame, rows: DataFrame) -> DataFrame:
    """Orders that each export adds, changes or withdraws against the one written before it.

    Each row counts for its own export and, as the earlier state, for the next one. An order
    has changed when one of its distinct rows stands on one side only; rows are compared over
    all columns, NULL equal to NULL. The first export is compared with nothing. Only the list of
    exports, one row per file, is sorted in one task.
    """
    written = Window.orderBy("written_at", "export_id")
    steps = exports.select("export_id", F.lead("export_id").over(written).alias("next_id"))
    sides = F.array(F.struct(F.col("export_id").alias("id"), F.lit(True).alias("new")),
                    F.struct(F.col("next_id").alias("id"), F.lit(False).alias("new")))
    values = [c for c in rows.columns if c != "export_id"]
    compared = (rows.join(steps, "export_id").select(*values, F.inline(sides))
                .where(F.col("id").isNotNull())
                .groupBy("id", *values).agg(F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old")))
    return (compared.groupBy("id", "order_id")
            .agg(F.bool_or("new").alias("new"), F.bool_or("old").alias("old"), F.bool_and(F.col("new") & F.col("old")).alias("same"))
            .where(~F.col("same"))
            .select(F.col("id").alias("export_id"), "order_id",
                    F.when(~F.col("old"), "added").when(~F.col("new"), "withdrawn").otherwise("changed").alias("change")))


def in_force(files: DataFrame, exports: DataFrame) -> DataFrame:
    """``files`` (with ``landed_at``) and the ``export_id`` that was in force when each landed.

    Of the exports that had arrived by then it is the one written last, ties going to the
    larger id. Files and exports are put in order within each hour; only the newest export of each
    hour passes through one task.
    """
    arrived = exports.select(F.col("arrived_at").alias("landed_at"), F.struct("written_at", "export_id").alias("version"))
    both = files.unionByName(arrived, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "landed_at"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy("hour").agg(F.max("version").alias("version")).select("hour", F.max("version").over(earlier).alias("before"))
    so_far = Window.partitionBy("hour").orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("within", F.max("version").over(so_far)).where(F.col("version").isNull())
            .join(before, "hour").select(*files.columns, F.greatest("within", "before")["export_id"].alias("export_id")))


def order_versions_in_force(lines: DataFrame, notices: DataFrame, exports: DataFrame, rows: DataFrame) -> DataFrame:
    """Per order and delivery file, its lines and the order header in force when the file landed.

    A file lands at its first notice. An order that the export in force does not hold, or holds
    in several different rows, gives one row without a header or one for each. Files without a notice
    have no ``landed_at``, and those that landed before all exports no ``export_id``.
    """
    landed = notices.groupBy("file_id").agg(F.min("event_time").alias("landed_at"))
    parts = lines.groupBy("order_id", "file_id").agg(F.count(F.lit(1)).alias("lines"))
    return (parts.join(in_force(landed, exports), "file_id", "left").join(rows.distinct(), ["export_id", "order_id"], "left")
            .select("order_id", "file_id", "landed_at", "lines", "export_id",
                    *[c for c in rows.columns if c not in ("export_id", "order_id")]))


ORDER_EXPORT_CHANGES_SQL = """
WITH e AS (SELECT export_id, lag(export_id) OVER (ORDER BY written_at, export_id) AS before FROM order_exports),
s AS (SELECT export_id, order_id, list_sort(list(DISTINCT CAST(r AS VARCHAR))) AS held
      FROM (SELECT export_id, order_id, struct_pack(user_id, eval_set, order_number, order_dow, order_hour_of_day,
                                                    days_since_prior) AS r FROM order_export_rows)
      GROUP BY export_id, order_id),
a AS (SELECT e.export_id, s.order_id, s.held FROM e JOIN s ON e.export_id = s.export_id),
b AS (SELECT e.export_id, s.order_id, s.held FROM e JOIN s ON e.before = s.export_id)
SELECT coalesce(a.export_id, b.export_id) AS export_id, coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN b.held IS NULL THEN 'added' WHEN a.held IS NULL THEN 'withdrawn' ELSE 'changed' END AS change
FROM a FULL JOIN b ON a.export_id = b.export_id AND a.order_id = b.order_id
WHERE a.held IS DISTINCT FROM b.held
"""

ORDER_VERSIONS_IN_FORCE_SQL = """
WITH f AS (SELECT file_id, min(event_time) AS landed_at FROM landing_files GROUP BY file_id),
l AS (SELECT order_id, p.file_id, any_value(landed_at) AS landed_at, count(*) AS lines
      FROM order_products p LEFT JOIN f ON p.file_id = f.file_id GROUP BY order_id, p.file_id),
v AS (SELECT l.*, (SELECT e.export_id FROM order_exports e WHERE e.arrived_at <= l.landed_at
                   ORDER BY e.written_at DESC, e.export_id DESC LIMIT 1) AS export_id FROM l)
SELECT v.order_id, file_id, landed_at, lines, v.export_id, user_id, eval_set, order_number, order_dow,
       order_hour_of_day, days_since_prior
FROM v LEFT JOIN (SELECT DISTINCT * FROM order_export_rows) r ON r.export_id = v.export_id AND r.order_id = v.order_id
"""
