"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so a cosine of ``least`` or more means a distance of at
most ``epsilon``. Rows are sorted by the grid cell, ``epsilon`` wide, of their coordinates on
the leading principal axes, and cut into short intervals of that order. Intervals are
joined recursively: long ones first, then the parts of those whose bounding boxes lie
within ``epsilon``. Only rows of close intervals are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.graph import component_labels

from .storage import stored

#: Rows in an interval, intervals in the next longer one, vectors the axes are fitted on, axes used.
ROWS, FAN, SAMPLE, AXES = 512, 16, 4096, 6


def _unit(flat: np.ndarray, size: int) -> np.ndarray:
    v = flat.astype(np.float64).reshape(-1, size)
    v = v / np.abs(v).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes of up to ``SAMPLE`` unit vectors of the commonest length.

    The axes only decide which comparisons can be skipped, never a result.
    """
    common = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if common is None:
        return np.zeros((0, 1))
    sample = vectors.where(F.size("v") == common["size"]).orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toArrow()
    unit = _unit(sample["v"].combine_chunks().flatten().to_numpy(), common["size"])
    return np.linalg.svd(unit - unit.mean(0), full_matrices=False)[2][:AXES]


def _located(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """``vectors`` with ``at``: coordinates on the axes, then the length of what the axes leave out."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros((len(batch), AXES + 1))
            size = np.diff(batch.column(2).offsets.to_numpy())
            own = np.flatnonzero(size == axes.shape[1]) if len(axes) else np.empty(0, np.int64)
            if len(own):
                unit = _unit(batch.column(2).take(pa.array(own)).flatten().to_numpy(), axes.shape[1])
                at[own, :len(axes)] = unit @ axes.T
                at[own, AXES] = np.sqrt(np.maximum(0, 1 - (at[own] ** 2).sum(1)))
            lists = pa.ListArray.from_arrays(np.arange(0, at.size + 1, AXES + 1, np.int32), at.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "at"])

    return vectors.mapInArrow(locate, "label long, first long, v array<double>, copies long, at array<double>")


def _intervals(vectors: DataFrame, epsilon: float, parts: int) -> DataFrame:
    """Stored intervals of the grid order: ``name, label, size, low, high, ids, copies, v``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def interval(rows: list[dict]) -> pa.RecordBatch:
            at = np.array([r["at"] for r in rows])
            row = {"label": rows[0]["label"], "size": len(rows[0]["v"]), "low": at.min(0).tolist(), "high": at.max(0).tolist(),
                   "ids": [r["first"] for r in rows], "copies": [r["copies"] for r in rows],
                   "v": _unit(np.array([r["v"] for r in rows]), len(rows[0]["v"])).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == ROWS or (row["label"], len(row["v"])) != (held[0]["label"], len(held[0]["v"]))):
                    yield interval(held)
                    held = []
                held.append(row)
        if held:
            yield interval(held)

    numbers = pa.list_(pa.float64())
    schema = pa.schema([("label", pa.int64()), ("size", pa.int32()), ("low", numbers), ("high", numbers),
                        ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("v", pa.binary())])
    order = ["label", F.size("v"), F.transform("at", lambda x: F.floor(x / epsilon)), "first"]
    return (vectors.repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .mapInArrow(cut, "label long, size int, low array<double>, high array<double>, ids array<long>, copies array<long>, v binary")
            .withColumn("name", F.col("ids")[0]))


def _gap(a: str, b: str) -> Column:
    """The squared distance between two bounding boxes."""
    side = F.zip_with(F.zip_with(f"{a}.low", f"{b}.high", lambda x, y: x - y),
                      F.zip_with(f"{b}.low", f"{a}.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(side, F.lit(0.0), lambda s, x: s + x * x)


def close_intervals(boxes: DataFrame, epsilon: float) -> DataFrame:
    """``block, one, two``: names of intervals that may hold vectors ``epsilon`` apart, each pair once.

    A block has the pairs of one run of ``FAN`` intervals with another. ``boxes`` holds ``name, label, size, low, high``. Runs of intervals are paired first; only
    the parts of close runs are looked at further.
    """
    place = F.row_number().over(Window.partitionBy("label", "size").orderBy("low", "name")) - 1
    boxes = stored(boxes.withColumn("place", place.cast("long")), "interval-boxes")
    most = boxes.agg(F.max("place")).head()[0] or 0
    steps = 0
    while FAN ** (steps + 1) <= most:
        steps += 1
    pairs = None
    for step in range(steps, -1, -1):
        run = F.expr(f"place DIV {FAN ** step}L")
        corner = lambda f, side: F.array(*(f(F.col(side)[i]) for i in range(AXES + 1))).alias(side)
        runs = (boxes.groupBy("label", "size", run.alias("run")).agg(corner(F.min, "low"), corner(F.max, "high"))
                .withColumn("up", F.expr(f"run DIV {FAN}L")))
        a, b = runs.alias("a"), runs.alias("b")
        same = (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size")) & (F.col("a.run") <= F.col("b.run"))
        if pairs is None:
            near = a.join(b, same)
        else:
            p = pairs.alias("p")
            near = (p.join(a, (F.col("p.label") == F.col("a.label")) & (F.col("p.size") == F.col("a.size")) & (F.col("p.one") == F.col("a.up")))
                    .join(b, same & (F.col("p.two") == F.col("b.up"))))
        pairs = near.where(_gap("a", "b") <= epsilon ** 2 * (1 + 1e-9) + 1e-12).select(
            "a.label", "a.size", F.col("a.run").alias("one"), F.col("b.run").alias("two"))
    name = boxes.select("label", "size", "place", "name")
    return (pairs.join(name.withColumnsRenamed({"place": "one", "name": "first"}), ["label", "size", "one"])
            .join(name.withColumnsRenamed({"place": "two", "name": "second"}), ["label", "size", "two"])
            .select(F.xxhash64("label", "size", F.expr(f"one DIV {FAN}L"), F.expr(f"two DIV {FAN}L")).alias("block"),
                    F.col("first").alias("one"), F.col("second").alias("two")))


def _linked(near: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For rows and columns of a link matrix, the smallest id each group of links reaches."""
    while True:
        low = np.minimum(one, np.where(near, two, one[:, None]).min(1))
        back = np.minimum(two, np.where(near, low[:, None], two).min(0))
        if (low == one).all() and (back == two).all():
            return np.r_[one, two]
        one, two = low, back


def vector_links(close: DataFrame, intervals: DataFrame, least: float) -> DataFrame:
    """``id, low, n``: links of each vector found in one block of interval pairs, and the smallest id they lead to.

    An interval travels once to each block that needs it, however many partners it has there.
    """
    def compare(block: pa.Table) -> pa.Table:
        held = {r["name"]: (np.frombuffer(r["v"]).reshape(-1, r["size"]), np.array(r["ids"]), np.array(r["copies"]), r["partners"])
                for r in block.to_pylist()}
        out = [[np.empty(0, np.int64)] for _ in range(3)]
        for name, (one, own, copies, partners) in held.items():
            for partner in partners:
                two, others, times, _ = held[partner]
                near = one @ two.T >= least
                if name == partner:
                    np.fill_diagonal(near, False)
                rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                if not len(rows):
                    continue
                near = near[np.ix_(rows, columns)]
                n = near @ times[columns]
                m = np.zeros(len(columns), np.int64) if name == partner else copies[rows] @ near
                for x, found in zip(out, (np.r_[own[rows], others[columns]], _linked(near, own[rows], others[columns]), np.r_[n, m]), strict=True):
                    x.append(found)
        return pa.table([pa.array(np.concatenate(x)) for x in out], names=["id", "low", "n"])

    ends = F.array(F.struct(F.col("one").alias("name"), F.col("two").alias("partner")), F.struct(F.col("two").alias("name"), F.lit(None).cast("long").alias("partner")))
    needed = close.select("block", F.inline(ends)).groupBy("block", "name").agg(F.collect_set("partner").alias("partners"))
    return (needed.join(intervals.select("name", "size", "ids", "copies", "v"), "name")
            .groupBy("block").applyInArrow(compare, "id long, low long, n long"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors link at a cosine of at least ``least`` when their labels are equal and not NULL.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    that links reach, and ``kept`` marks one vector of each component. Vectors that are NULL,
    empty, zero or hold a NULL, infinite or NaN component, and vectors of other lengths, do
    not link. Equal vectors are compared once, as one with many copies.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = stored(rows.withColumn("v", F.when(sound & F.col("label").isNotNull(), F.col("v"))), "vectors")
    each = stored(rows.where("v IS NOT NULL").groupBy("label", "v")
                  .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                  .select("label", "first", "v", "copies"), "distinct-vectors")
    epsilon = float(np.sqrt(2 - 2 * least))
    parts = each.count() // (16 * ROWS) + 1
    blocks = stored(_intervals(_located(each, principal_axes(each)), epsilon, parts), "vector-intervals")
    close = stored(close_intervals(blocks.select("name", "label", "size", "low", "high"), epsilon), "close-intervals")
    links = stored(vector_links(close, blocks, least), "vector-links")
    label = component_labels(links.select(F.col("id").alias("src"), F.col("low").alias("dst")))
    found = (each.join(links.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n")), "first", "left")
             .join(label.withColumnRenamed("node", "first"), "first", "left"))
    found = found.select(F.col("label").alias("_label"), F.col("v").alias("_v"),
                         (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component"))
    whole = rows.join(found, (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left")
    component = F.coalesce("component", "vec_id")
    return whole.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
