"""Graph analyses over the companion graph and the route network.

All of them are iterative DataFrame jobs.  Each round's result is saved
as a table under ``spark.checkpoint.dir``, so the lineage
stays short and a lost executor recomputes at most one round.  Rounds
stop on a convergence test that is one small aggregate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir

DAMPING = 0.85

TRAVEL_TRIOS_SQL = """
WITH clean AS (SELECT * FROM teleports
               WHERE passenger_id >= 0 AND teleport_id >= 0 AND teleport_date > DATE '1970-01-01'),
numbered AS (SELECT teleport_id, passenger_id,
                    row_number() OVER (PARTITION BY teleport_id ORDER BY passenger_id) AS rn
             FROM clean),
edges AS (
  SELECT least(a.passenger_id, b.passenger_id) AS x, greatest(a.passenger_id, b.passenger_id) AS y
  FROM numbered a JOIN numbered b ON a.teleport_id = b.teleport_id AND a.rn < b.rn
  GROUP BY 1, 2 HAVING count(*) >= 4 AND x < y)
SELECT e1.x AS passenger_id_1, e1.y AS passenger_id_2, e2.y AS passenger_id_3
FROM edges e1 JOIN edges e2 ON e1.x = e2.x AND e1.y < e2.y
JOIN edges e3 ON e3.x = e1.y AND e3.y = e2.y
"""


def _cut(df: DataFrame, path: str | None = None) -> DataFrame:
    # A table in the shared folder cuts the lineage and survives executor loss.  Unlike a
    # checkpoint it is compressed, and computed once.
    path = path or work_dir(df.sparkSession, "graph")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _large_star(e: DataFrame) -> DataFrame:
    # e holds undirected edges as (a, b) with a < b.  Each node links its larger
    # neighbours to the smallest node of its closed neighbourhood.
    nbr = e.select(F.col("a").alias("u"), F.col("b").alias("v")) \
        .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = nbr.join(low, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    low = e.groupBy("b").agg(F.min("a").alias("m"))
    out = e.join(low, "b")
    linked = out.select(F.col("m").alias("a"), F.col("a").alias("b")) \
        .where(F.col("a") != F.col("b"))
    own = low.select(F.col("m").alias("a"), F.col("b"))
    return linked.unionByName(own).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component, size): component = smallest node id in its connected component.

    Alternating large-star and small-star steps (Kiveris et al., 2014)
    converge in a logarithmic number of rounds; the result is a set of
    stars centred on each component's smallest node.
    """
    e = (edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
         .where(F.col("a") != F.col("b")).distinct())
    e = _cut(e)
    size = e.count()
    for _ in range(max_rounds):
        nxt = _cut(_small_star(_large_star(e)))
        # Both are sets of edges: equal sizes and nothing new means nothing changed.
        nxt_size = nxt.count()
        if nxt_size == size and nxt.subtract(e).isEmpty():
            e = nxt
            break
        e, size = nxt, nxt_size
    else:
        raise RuntimeError("connected components did not converge")
    labels = (e.select(F.col("b").alias("node"), F.col("a").alias("component"))
              .unionByName(e.select(F.col("a").alias("node"), F.col("a").alias("component")))
              .groupBy("node").agg(F.min("component").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def triangles(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(n1, n2, n3), n1 < n2 < n3, for every triangle of an undirected graph.

    Edges are oriented from the lower-degree end to the higher-degree end
    (ties by id), so every node has at most about sqrt(2m) outgoing edges
    and a hub's many edges point at it instead of fanning out from it.
    Each triangle then appears as exactly one wedge u->v, u->w closed by
    an edge between v and w.
    """
    e = (edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
         .where(F.col("a") != F.col("b")).distinct())
    ends = e.select(F.col("a").alias("n")).unionByName(e.select(F.col("b").alias("n")))
    degree = ends.groupBy("n").agg(F.count(F.lit(1)).alias("d"))
    da = degree.select(F.col("n").alias("a"), F.col("d").alias("da"))
    db = degree.select(F.col("n").alias("b"), F.col("d").alias("db"))
    rated = e.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = rated.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    x = oriented.select("u", F.col("v").alias("x"))
    y = oriented.select("u", F.col("v").alias("y"))
    wedges = x.join(y, "u").where(F.col("x") < F.col("y"))
    closing = e.select(F.col("a").alias("x"), F.col("b").alias("y"))
    lo = wedges.select("u", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    tri = lo.join(closing, ["x", "y"])
    a, b, c = F.col("u"), F.col("x"), F.col("y")
    return tri.select(F.least(a, b, c).alias("n1"),
                      (a + b + c - F.least(a, b, c) - F.greatest(a, b, c)).alias("n2"),
                      F.greatest(a, b, c).alias("n3"))


def hop_distances(edges: DataFrame, src: str = "src", dst: str = "dst",
                  max_rounds: int = 10_000) -> DataFrame:
    """(from_node, to_node, hops): fewest directed edges between every reachable ordered pair.

    Breadth-first search from all nodes at once: each round extends the
    newest frontier by one edge and keeps pairs not reached before.
    """
    e = (edges.select(F.col(src).alias("mid"), F.col(dst).alias("to_node"))
         .where(F.col("mid") != F.col("to_node")).distinct())
    e = _cut(e)
    reached = _cut(e.select(F.col("mid").alias("from_node"), "to_node", F.lit(1).alias("hops")))
    frontier = reached
    for step in range(2, max_rounds + 2):
        nxt = (frontier.select("from_node", F.col("to_node").alias("mid"))
               .join(e, "mid").select("from_node", "to_node")
               .where(F.col("from_node") != F.col("to_node")).distinct()
               .join(reached.select("from_node", "to_node"), ["from_node", "to_node"],
                     "left_anti"))
        frontier = _cut(nxt.select("from_node", "to_node", F.lit(step).alias("hops")))
        if frontier.isEmpty():
            break
        reached = _cut(reached.unionByName(frontier))
    else:
        raise RuntimeError(f"some nodes lie more than {max_rounds} edges apart")
    return reached.select("from_node", "to_node", F.col("hops").cast("bigint").alias("hops"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             nodes: DataFrame | None = None, damping: float = DAMPING, tol: float = 1e-12,
             max_rounds: int = 1000) -> DataFrame:
    """(node, rank): weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` are directed with positive weights.  ``nodes`` lists every
    node (default: the edge ends); nodes without outgoing weight are
    dangling.  Power iteration stops when the L1 change falls below
    ``tol``.

    The edges (u, v, w) are hash-partitioned by u once, sorted and cached, which
    keeps their partitioning known to the planner and lets the cache store each u
    once.  Each round re-partitions only the ranks (one row per node) the same way,
    so the join never moves the edges; the per-target sums are combined map-side
    before their shuffle.  Every round's ranks are saved in place of those of the
    round before the last, and its shuffle files go when it ends, so the disk
    holds no more after many rounds than after two.  Adaptive execution is paused
    for the rounds, because it would re-plan the cached table's partitioning away and
    shuffle the edges again every round.
    """
    spark = edges.sparkSession
    settings = {"spark.sql.adaptive.enabled": "false",
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return _pagerank_rounds(spark, edges, src, dst, weight, nodes, damping, tol, max_rounds)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _pagerank_rounds(spark, edges, src, dst, weight, nodes, damping, tol, max_rounds):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = _cut(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).alias("w"))
             .where(F.col("w") > 0))
    if nodes is None:
        nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node")))
    out = e.groupBy(F.col("u").alias("node")).agg(F.sum(F.col("w").cast("double")).alias("out"))
    folder = work_dir(spark, "ranks")
    # Nodes without outgoing weight have no ``out``.
    ranks = _cut(nodes.select("node").distinct().join(out, "node", "left"), f"{folder}/start")
    counts = ranks.agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("out").isNull(), 1)).alias("dangling")).first()
    n, dangling_nodes = counts["n"], counts["dangling"]
    if n == 0:
        return ranks.select("node", F.lit(0.0).alias("rank"))
    e = e.repartition(parts, "u").sortWithinPartitions("u").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    for turn in range(max_rounds):
        by_source = ranks.where(F.col("out").isNotNull()) \
            .select(F.col("node").alias("u"), (F.col("rank") / F.col("out")).alias("each")) \
            .repartition(parts, "u")
        inflow = (e.join(by_source, "u")
                  .groupBy(F.col("v").alias("node")).agg(F.sum(F.col("each") * F.col("w")).alias("inflow")))
        spread = F.lit(0.0)
        if dangling_nodes:
            spread = ranks.where(F.col("out").isNull()).agg(F.sum("rank")).scalar() / F.lit(n)
        new = _cut(ranks.join(inflow, "node", "left")
                   .select("node", "out", F.col("rank").alias("old"),
                           (F.lit((1 - damping) / n)
                            + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + spread))
                           .alias("rank")), f"{folder}/{turn % 2}")
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
    e.unpersist()
    return ranks.select("node", "rank")
