"""Arrival notices of the landing bucket: which table load each new object starts.

A notice starts a load when it comes from the watched bucket, reports a
created object and the object's key lies under one of the table prefixes
(``data_csv/<table>/``, case-sensitive). Notices are delivered at least
once, so identical repeats of a file's notice collapse to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schemas import BASE_SCHEMAS, SNAPSHOT_TABLES

# The bucket whose creations start loads, and the key prefix of each table.
WATCHED_BUCKET = "grocer-landing-dev"
CREATED_EVENT_PREFIX = "ObjectCreated:"
REMOVED_EVENT_PREFIX = "ObjectRemoved:"
KEY_ROOT = "data_csv/"
ROUTED_TABLES = tuple(BASE_SCHEMAS)


def target_table(object_key: Column, tables: Sequence[str] = ROUTED_TABLES) -> Column:
    """The table whose prefix ``data_csv/<table>/`` starts the key, else NULL."""
    out = F.lit(None).cast("string")
    for t in tables:
        out = F.when(object_key.startswith(f"{KEY_ROOT}{t}/"), F.lit(t)).otherwise(out)
    return out


def routed_notices(notices: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """Notices that start a load, with ``target_table``; repeats are not yet removed."""
    return (notices
            .where((F.col("bucket") == F.lit(bucket))
                   & F.col("event_name").startswith(CREATED_EVENT_PREFIX))
            .withColumn("target_table", target_table(F.col("object_key")))
            .where(F.col("target_table").isNotNull()))


def route_landing_events(notices: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """One row per file that starts a load: ``file_id, object_key, target_table, event_time``.

    Repeated notices of a file are identical, so keeping the earliest one is
    the same as keeping any.
    """
    routed = routed_notices(notices, bucket)
    first = routed.groupBy("file_id").agg(
        F.min(F.struct("event_time", "object_key", "target_table")).alias("n"))
    return first.select("file_id", "n.object_key", "n.target_table", "n.event_time")


def latest_file_per_table(notices: DataFrame, tables: Sequence[str] = SNAPSHOT_TABLES,
                          bucket: str = WATCHED_BUCKET) -> DataFrame:
    """Per replaced-on-arrival table, the routed file with the latest notice (ties: larger id)."""
    routed = route_landing_events(notices, bucket).where(F.col("target_table").isin(*tables))
    newest = routed.groupBy("target_table").agg(
        F.max(F.struct("event_time", "file_id", "object_key")).alias("n"))
    return newest.select("target_table", "n.file_id", "n.object_key", "n.event_time")


def files_present(notices: DataFrame, table: str, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """``file_id`` of every object that lies under the table's prefix after all notices.

    The latest notice of a key decides (ties: larger id): a creation leaves that version in the
    folder, a removal leaves nothing. Repeated notices change nothing.
    """
    created = F.col("event_name").startswith(CREATED_EVENT_PREFIX)
    latest = (notices
              .where((F.col("bucket") == bucket) & F.col("object_key").startswith(f"{KEY_ROOT}{table}/")
                     & (created | F.col("event_name").startswith(REMOVED_EVENT_PREFIX)))
              .groupBy("object_key").agg(F.max(F.struct("event_time", "file_id", created.alias("created"))).alias("n")))
    return latest.where("n.created").select("n.file_id")


def present_order_lines(lines: DataFrame, notices: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """The order lines of all files that the landing folder holds now, repeats included."""
    return (lines.join(files_present(notices, "order_products", bucket), "file_id", "left_semi")
            .select(*BASE_SCHEMAS["order_products"].names))


_ROUTE_CASE = " ".join(f"WHEN starts_with(object_key, '{KEY_ROOT}{t}/') THEN '{t}'"
                       for t in ROUTED_TABLES)

ROUTE_LANDING_EVENTS_SQL = f"""
SELECT DISTINCT file_id, object_key, CASE {_ROUTE_CASE} END AS target_table,
       CAST(timezone('UTC', event_time) AS TIMESTAMP) AS event_time
FROM landing_files
WHERE bucket = '{WATCHED_BUCKET}' AND starts_with(event_name, '{CREATED_EVENT_PREFIX}')
  AND (CASE {_ROUTE_CASE} END) IS NOT NULL
"""

_SNAPSHOTS = ", ".join(f"'{t}'" for t in SNAPSHOT_TABLES)

LATEST_FILE_PER_TABLE_SQL = f"""
WITH r AS ({ROUTE_LANDING_EVENTS_SQL}), k AS (
  SELECT *, row_number() OVER (PARTITION BY target_table
                               ORDER BY event_time DESC, file_id DESC) AS n
  FROM r WHERE target_table IN ({_SNAPSHOTS}))
SELECT target_table, file_id, object_key, event_time FROM k WHERE n = 1
"""

PRESENT_ORDER_LINES_SQL = f"""
WITH n AS (
  SELECT file_id, event_name,
         row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, file_id DESC) AS place
  FROM landing_files
  WHERE bucket = '{WATCHED_BUCKET}' AND starts_with(object_key, '{KEY_ROOT}order_products/')
    AND (starts_with(event_name, '{CREATED_EVENT_PREFIX}') OR starts_with(event_name, '{REMOVED_EVENT_PREFIX}')))
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products
WHERE file_id IN (SELECT file_id FROM n WHERE place = 1 AND starts_with(event_name, '{CREATED_EVENT_PREFIX}'))
"""
