"""The co-purchase graph: products linked by frequent co-purchase, weighted by
how many orders hold both.

The algorithms iterate a join of a per-node table with the edge table and
an aggregate by node, all distributed; the driver only loops and reads a few
numbers per round. Each round's node table is written with
``DataFrame.checkpoint`` into the session's checkpoint folder, so a lost
executor recomputes at most one round and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.sizing import broadcast_if_small
from basketry.workspace import new_work_dir

#: Row limit under which the labels of all nodes are broadcast.
SMALL_ROWS = 1_000_000


def undirected_edges(pairs: DataFrame, weight: str = "orders") -> DataFrame:
    """``src, dst, weight`` in both directions from ``product_a, product_b`` rows."""
    fwd = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"),
                       F.col(weight).cast("double").alias("weight"))
    back = fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return fwd.unionByName(back)


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a round's node table in the checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


def _written(df: DataFrame) -> DataFrame:
    """Like ``_cut``, for loops of long expressions: a file carries no facts about its columns
    from one round's plan to the next, which would make planning ever slower."""
    path = new_work_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_rounds: int = 500) -> DataFrame:
    """``product_id, score``: the weighted PageRank vector, scores summing to 1.

    Each round moves every node's score along its edges in proportion to
    weight, damps it, and adds the uniform jump. Every node of an undirected
    edge list has an out-edge, so no score leaks. Stops when no score changes
    by more than ``tol`` of itself, so small scores of a large graph are as
    exact as large ones; raises when ``max_rounds`` do not get there.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    share = _cut(edges.join(out_weight, "src")
                 .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")))
    nodes = _cut(share.select(F.col("src").alias("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("product_id"), F.lit(0.0).alias("score"))
    rank = nodes.select("node", F.lit(1.0 / n).alias("score"))
    for _ in range(max_rounds):
        moved = (share.join(rank.withColumnRenamed("node", "src"), "src")
                 .groupBy(F.col("dst").alias("node"))
                 .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        rank = _cut(rank.withColumnRenamed("score", "_old").join(moved, "node", "left")
                    .select("node", "_old", (F.lit((1.0 - damping) / n) + F.lit(damping)
                                             * F.coalesce("_in", F.lit(0.0))).alias("score")))
        change = rank.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).head()[0]
        rank = rank.drop("_old")
        if change < tol:
            return rank.select(F.col("node").alias("product_id"), "score")
    raise RuntimeError(f"PageRank still changes by {change:.1e} after {max_rounds} rounds")


def _lowest_links(edges: DataFrame) -> DataFrame:
    """``node, low`` for each link: every neighbour above a node is tied to the node's
    lowest neighbour (or the node itself), then every node ties its lower neighbours together."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    # Stored first, so that the join may split the many links of one node between tasks.
    floor = _cut(both.groupBy("node").agg(F.min("low").alias("_low"))
                 .select("node", F.least("node", "_low").alias("_low")))
    lifted = _cut(both.join(floor, "node").where(F.col("low") > F.col("node"))
                  .select(F.col("low").alias("node"), F.col("_low").alias("low")).distinct())
    least = _cut(lifted.groupBy("node").agg(F.min("low").alias("_low")))
    tied = (lifted.join(least, "node").where(F.col("low") > F.col("_low"))
            .select(F.col("low").alias("node"), F.col("_low").alias("low")))
    return tied.unionByName(least.withColumnRenamed("_low", "low")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component``: every node of an edge list with the smallest node it can reach.

    ``edges`` holds ``src, dst`` in any direction, repeats and self-links
    allowed; rows with a NULL end are ignored and a node with only a link to
    itself is its own component. Links are rewritten towards ever lower nodes
    until each component is a star around its smallest node. Every round about
    halves the remaining distances, so long chains need few rounds, and the
    loop runs until nothing changes: there is no round limit.
    """
    given = _cut(edges.where("src IS NOT NULL AND dst IS NOT NULL")
                 .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
                 .distinct())
    links = given.where("node <> low")
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")))
    before = tuple(links.agg(*mark).head())
    while before[0]:
        links = _cut(_lowest_links(links))
        after = tuple(links.agg(*mark).head())
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node")).distinct()
    alone = (given.where("node = low").select("node")
             .join(links.select("node").unionByName(roots), "node", "left_anti"))
    return (links.withColumnRenamed("low", "component")
            .unionByName(roots.unionByName(alone).withColumn("component", F.col("node"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``product_id, component_id, component_size``; the id is the component's smallest product."""
    label = _cut(component_labels(edges))
    sizes = label.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (label.join(sizes, "component")
            .select(F.col("node").alias("product_id"), F.col("component").alias("component_id"),
                    "component_size"))


def _worth(label: DataFrame, edges: DataFrame, total: int, by: list[str]) -> DataFrame:
    """``total`` squared times each label's share of the modularity, as a whole number; ``total`` is twice the weight of all edges.

    ``label`` holds ``node, degree`` and the columns ``by``; nodes with equal ``by`` are one community.
    """
    ends = label.select(F.col("node").alias("src"), *by)
    inside = (edges.join(ends, "src").join(label.select(F.col("node").alias("dst"), *(F.col(c).alias(f"_{c}") for c in by)), "dst")
              .where(" AND ".join(f"{c} = _{c}" for c in by)).groupBy(*by).agg(F.sum("weight").alias("_in")))
    return (label.groupBy(*by).agg(F.sum("degree").cast("decimal(19,0)").alias("_all")).join(inside, by, "left")
            .select(*by, (F.coalesce("_in", F.lit(0)).cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
                          - F.col("_all") * F.col("_all")).alias("worth")))


def communities(edges: DataFrame, labels: int = 16, share: int = 3, patience: int = 5) -> DataFrame:
    """``product_id, community_id, community_size``: groups linked by more weight than chance gives.

    ``edges`` are ``undirected_edges`` with whole numbers as weights. Nodes start with one of
    ``labels`` labels, taken from a hash. In every round each node looks for the label among its
    neighbours that raises the modularity most, and one in ``share`` nodes takes it: if all did,
    neighbours would swap labels forever. The search ends once ``patience`` rounds in a row bring
    less than 0.0001. Parts of a label without a link between them become communities of their own,
    and a connected component stays whole where its parts are worth less than that.

    All sums are of whole numbers and ties go to the label a node has, then to the lowest, so the
    order of rows changes nothing. The id is the community's smallest product. No edges give no rows.
    """
    edges = _written(edges.select("src", "dst", F.col("weight").cast("long").alias("weight")))
    now = _written(edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
               .withColumn("label", F.pmod(F.xxhash64("node"), F.lit(labels)).cast("int")))
    size = dict(now.groupBy("label").agg(F.sum("degree")).collect())  # one row a label
    twice = sum(size.values())
    best, found, idle, turn = None, now, 0, 0
    while twice and idle < patience:
        ends = broadcast_if_small(now.select(F.col("node").alias("dst"), "label"), SMALL_ROWS)
        sizes = F.broadcast(edges.sparkSession.createDataFrame([(i, n, turn) for i, n in size.items()], "label int, size long, turn int"))
        near = (edges.join(ends, "dst").select(F.col("src").alias("node"), "label", "weight")
                .unionByName(now.select("node", "label", F.lit(0).cast("long").alias("weight")))
                .groupBy("node", "label").agg(F.sum("weight").alias("near")))
        old = broadcast_if_small(now.withColumnRenamed("label", "old"), SMALL_ROWS)
        own = F.col("label") == F.col("old")
        gain = (F.col("near").cast("double") * F.lit(float(twice))
                - F.col("degree").cast("double") * (F.col("size") - F.when(own, F.col("degree")).otherwise(0)))
        chosen = _written(near.join(old, "node").join(sizes, "label").groupBy("node", "degree", "old", "turn")
                      .agg(F.max(F.struct(gain.alias("gain"), own.alias("own"), (-F.col("label")).alias("low"))).alias("_best"),
                           F.sum(F.when(own, F.col("near")).otherwise(0)).alias("near"))
                      .select("node", "degree", "old", "near", (~F.col("_best.own")).cast("int").alias("wish"),
                              F.when(F.pmod(F.xxhash64("node", "turn"), F.lit(share)) == 0, -F.col("_best.low"))
                              .otherwise(F.col("old")).alias("label")))
        moved = chosen.groupBy("old", "label").agg(*(F.sum(c).alias(c) for c in ("degree", "near", "wish"))).collect()  # one row for two labels
        # The modularity of the labels that this round began with, times the square of ``twice``.
        worth = sum(r.near for r in moved) * twice - sum(n * n for n in size.values())
        idle = 0 if best is None or worth - best > twice * twice // 10_000 else idle + 1
        if best is None or worth > best:
            best, found = worth, now
        if not any(r.wish for r in moved):
            break
        now = chosen.select("node", "degree", "label")
        size = {i: sum(r.degree for r in moved if r.label == i) for i in {r.label for r in moved}}
        turn += 1

    ends = found.select("node", "label")
    within = (edges.join(ends.toDF("src", "_a"), "src").join(ends.toDF("dst", "_b"), "dst").where("_a = _b").select("src", "dst")
              .unionByName(found.select(F.col("node").alias("src"), F.col("node").alias("dst"))))
    parts = _written(component_labels(within).withColumnRenamed("component", "part").join(found.select("node", "degree"), "node"))
    part = parts.select("node", "part")
    between = edges.join(part.toDF("src", "_a"), "src").join(part.toDF("dst", "_b"), "dst").select(F.col("_a").alias("src"), F.col("_b").alias("dst"))
    whole = component_labels(between.distinct()).toDF("part", "whole")
    parts = _written(parts.join(whole, "part"))
    split = _worth(parts, edges, twice, ["whole", "part"]).groupBy("whole").agg(F.sum("worth").alias("_split"))
    better = split.join(_worth(parts, edges, twice, ["whole"]), "whole").select("whole", (F.col("_split") > F.col("worth")).alias("_better"))
    label = _written(parts.join(better, "whole").select("node", F.when(F.col("_better"), F.col("part")).otherwise(F.col("whole")).alias("community_id")))
    count = label.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return label.join(count, "community_id").select(F.col("node").alias("product_id"), "community_id", "community_size")
