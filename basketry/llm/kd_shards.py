"""Shards of near-equal bytes that keep alike documents together, by a k-d tree.

All documents start in one node. A node that owes more than one shard is cut at
the weighted median of its widest metadata dimension (source, language, length or
id), weights being bytes. A median is found by counting bytes per bin and looking
closer into the bin it falls in: each look is one aggregate over the stored
metadata, and the driver sees only the bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored
from .text import utf8

#: Bins of all nodes together in one look, and of one node at least.
BINS, LEAST_BINS = 1 << 15, 8
#: Equal texts stay together if they weigh no more than this share of a shard.
TOGETHER = 1 / 50
#: Rows that one task numbers within a shard.
NUMBERED = 50_000


def _prefix(name: str) -> Column:
    """The first seven bytes of a string as a number that sorts like it; NULL first."""
    digits = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("long") + 1, F.lit(0).cast("long"))


def _axes() -> list[Column]:
    size = F.octet_length(F.coalesce("text", F.lit("")))
    return [_prefix("source"), _prefix("lang"), (F.log2(size + 1.0) * 1e6).cast("long"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long"))]


def metadata() -> list[Column]:
    """``size`` (UTF-8 bytes plus one), the ``axes`` and ``text_hash``, which equal texts share."""
    return [(F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
            F.array(*_axes()).alias("axes"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")]


def _tie() -> Column:
    """Puts documents in an order of its own; those without an id are told apart by their text."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("id").cast("long"), "text_hash")), 1)


def number_of_shards(docs: DataFrame, target_bytes: int) -> int:
    return max(1, round((docs.agg(F.sum("size")).head()[0] or 0) / target_bytes))


def grouped_by_text(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (with ``metadata``) and ``tie``, which orders documents that are equal in an axis.

    Equal texts get the axes of their smallest id and one tie, so no cut parts them. Only
    groups above ``TOGETHER`` of a shard, of which there are few, are spread by their ids.
    """
    most = (docs.agg(F.sum("size")).head()[0] or 0) * TOGETHER / shards
    groups = (docs.groupBy("text_hash").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_n"), F.min(F.struct("id", "axes")).alias("_first"))
              .where(F.col("_n") > 1))
    # At most ``shards / TOGETHER`` groups are that large; their rows take a key of their own through the join.
    large = F.broadcast(groups.where(F.col("_bytes") > most).select("text_hash", F.lit(True).alias("_large")))
    small = groups.where(F.col("_bytes") <= most).select(F.col("text_hash").alias("_key"), F.col("_first.axes").alias("_axes"))
    key = F.when(F.col("_large"), F.xxhash64("id", "text_hash")).otherwise(F.col("text_hash"))
    return (docs.join(large, "text_hash", "left").withColumn("_key", key).join(small, "_key", "left")
            .withColumn("tie", F.when(F.col("_axes").isNull(), _tie()).otherwise(F.shiftrightunsigned("text_hash", 1)))
            .withColumn("axes", F.coalesce("_axes", "axes")).drop("_axes", "_key", "_large"))


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


def _cut(rows: DataFrame, wanted: dict[int, float], value: Column) -> dict[int, tuple[int, float]]:
    """Per node the smallest value up to which the rows weigh at least ``wanted``, and the weight below it."""
    spark, found = rows.sparkSession, {}
    span = rows.groupBy("node").agg(F.min(value), F.max(value)).collect()
    look = {n: (low, high, 0.0) for n, low, high in span if n in wanted}
    while look:
        width = {n: (high - low) // max(LEAST_BINS, BINS // len(look)) + 1 for n, (low, high, _) in look.items()}
        at = _small(spark, [(n, look[n][0], look[n][1], w) for n, w in width.items()],
                    "node long, low long, high long, width long")
        bins: dict[int, list] = {}
        for n, _, low, high, weight in (
                rows.withColumn("value", value).join(at, "node").where("value BETWEEN low AND high")
                .groupBy("node", F.expr("(value - low) DIV width").alias("bin"))
                .agg(F.min("value"), F.max("value"), F.sum("size")).collect()):
            bins.setdefault(n, []).append((low, high, weight))
        for n, below in [(n, x[2]) for n, x in look.items()]:
            for low, high, weight in sorted(bins[n]):
                if below + weight >= wanted[n]:
                    break
                below += weight
            else:
                below -= weight
            look[n] = (low, high, below)
            if low == high:
                found[n] = look.pop(n)[::2]
    return found


def kd_cuts(docs: DataFrame, shards: int) -> list[list[tuple]]:
    """The cuts of the tree, level by level, for ``shards`` leaves.

    ``docs`` holds ``size``, ``axes`` and ``tie``. A cut is ``node, axis, value, tie, first
    shard on the right``; a node is named by its first shard. The number of shards
    bounds what the driver holds.
    """
    owed, cuts = {0: shards}, []
    whole = None
    while open_nodes := {n: k for n, k in owed.items() if k > 1}:
        rows = placed(docs, cuts)
        ends = [f(F.col("axes")[i]) for i in range(4) for f in (F.min, F.max)]
        seen = {r[0]: (r[1], r[2:]) for r in rows.groupBy("node").agg(F.sum("size"), *ends).collect()}
        spread = {n: [b - a for a, b in zip(e[::2], e[1::2], strict=True)] for n, (_, e) in seen.items()}
        whole = whole or spread.get(0)
        open_nodes = {n: k for n, k in open_nodes.items() if n in seen}
        if not open_nodes:
            break
        axis = {n: max(range(4), key=lambda i, n=n: (spread[n][i] / (whole[i] or 1), i)) for n in open_nodes}
        wanted = {n: seen[n][0] * ((k + 1) // 2) / k for n, k in open_nodes.items()}
        own = _small(docs.sparkSession, list(axis.items()), "node long, axis int")
        rows = rows.join(own, "node").withColumn("value", F.expr("axes[axis]")).drop("axis")
        value = _cut(rows.select("node", "size", F.col("value").alias("v")), wanted, F.col("v"))
        tied = _small(docs.sparkSession, [(n, v) for n, (v, _) in value.items()], "node long, value long")
        tie = _cut(rows.join(tied, ["node", "value"]).select("node", "size", "tie"),
                   {n: wanted[n] - value[n][1] for n in value}, F.col("tie"))
        level = []
        for n, k in open_nodes.items():
            level.append((n, axis[n], value[n][0], tie[n][0], n + (k + 1) // 2))
            owed |= {n: (k + 1) // 2, n + (k + 1) // 2: k // 2}
        cuts.append(level)
    return cuts


def placed(docs: DataFrame, cuts: list[list[tuple]]) -> DataFrame:
    """``docs`` (with ``axes`` and ``tie``) and the ``node`` each row falls in, down to its shard."""
    rows = docs.withColumn("node", F.lit(0).cast("long"))
    for level in cuts:
        cut = _small(docs.sparkSession, level, "node long, _axis int, _value long, _tie long, _right long")
        right = F.expr("axes[_axis] > _value OR axes[_axis] = _value AND tie > _tie")
        rows = (rows.join(cut, "node", "left")
                .withColumn("node", F.when(right, F.col("_right")).otherwise(F.col("node")))
                .drop("_axis", "_value", "_tie", "_right"))
    return rows


def numbered(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (with ``shard`` and ``doc_id``) and a ``slot`` counting from 0 without gaps in each shard.

    A shard is numbered in blocks of bounded size, so no task sorts a whole shard.
    """
    blocks = rows.count() // (shards * NUMBERED) + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    size = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    start = size.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id"))
    return (rows.withColumn("_place", place).join(start, ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_block", "_place", "_start"))


def kd_sharded(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Every document with all its columns, plus the ``shard`` it belongs to.

    NULL or empty texts weigh one byte. Rows that agree in id and metadata go to the same shard. Texts are
    not moved for this, so equal texts with different ids may part; remove copies first, or take
    the shards from ``shard_assignment``. An empty table gives an empty result. A ``shard`` that the
    documents already have is replaced.
    """
    docs = docs.drop("shard")
    rows = docs.select(F.struct("*").alias("doc"), *metadata()).withColumn("tie", _tie())
    meta = stored(rows.select("size", "axes", "tie"), "kd-metadata")
    return placed(rows, kd_cuts(meta, shards or number_of_shards(meta, target_bytes))).select("doc.*", F.col("node").cast("int").alias("shard"))


def shard_assignment(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every document.

    The tree balances bytes, so ``law`` is ``bytes`` and ``grown_shard`` is NULL. Equal texts share a
    shard, unless all of them weigh more than a fiftieth of one.
    """
    meta = stored(docs.select("doc_id", F.crc32(utf8("text")).alias("text_crc32"), *metadata()), "kd-metadata")
    places = stored(grouped_by_text(meta, shards), "kd-places")
    rows = placed(places, kd_cuts(places, shards)).withColumn("shard", F.col("node").cast("int"))
    rows = numbered(stored(rows.select("doc_id", "size", "text_crc32", "shard"), "kd-shards"), shards)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
