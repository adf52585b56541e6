"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregate; the driver only loops and reads one
small aggregate per round to decide whether to stop. Every round's state is
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor costs one round, not the whole history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.config import ensure_checkpoint_dir, run_folder
from wikimaint.sources.parts import PartTable
from wikimaint.sources.sinks import stored

# Visited sets are kept as a union of checkpointed pieces and compacted
# into one checkpoint after this many pieces.
COMPACT_EVERY = 8


# Edges that one task of a round handles.
EDGES_PER_TASK = 250_000


@contextmanager
def steady_partitions(spark: SparkSession, edges: int) -> Iterator[None]:
    """Run rounds with a fixed number of partitions that suits ``edges``.

    Checkpoints written under adaptive execution forget how their rows are
    partitioned, so every round would shuffle the whole graph again. The session's
    settings are put back afterwards.
    """
    own = {"spark.sql.adaptive.enabled": "false",
           "spark.sql.shuffle.partitions": str(math.ceil(edges / EDGES_PER_TASK) + 1)}
    before = {k: spark.conf.get(k) for k in own}
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compact(parts: list[DataFrame]) -> list[DataFrame]:
    return [_union(parts).checkpoint()] if len(parts) >= COMPACT_EVERY else parts


def shortest_depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Fewest steps from ``roots`` to every node reachable in one or more steps.

    ``edges`` has ``src, dst``; ``roots`` has ``node``. Returns ``node,
    depth`` for reachable nodes other than the roots (breadth-first, one
    round per depth).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").distinct().checkpoint()
    visited = [roots.select("node").distinct().withColumn("depth", F.lit(0)).checkpoint()]
    frontier = visited[0].select("node")
    depth = 0
    while True:
        depth += 1
        step = frontier.join(e, frontier.node == e.src).select(F.col("dst").alias("node")).distinct()
        new = step.join(_union(visited), "node", "left_anti").checkpoint()
        if new.isEmpty():
            break
        visited = _compact(visited + [new.withColumn("depth", F.lit(depth))])
        frontier = new
    return _union(visited).filter(F.col("depth") > 0)


def _contraction(edges: DataFrame, folder: str) -> list[DataFrame]:
    """Take nodes out of a graph in rounds, until no edge is left.

    Paths through a node that goes live on as edges between its neighbours, so
    distances and reachability among the others stay as they are. A round takes
    out many nodes, none next to each other, and only such as need no more new edges
    than they had; so long paths and trees take a number of rounds that grows with the
    logarithm of their length. Where no node is like that, the limit is raised, which
    happens only once every node lies on or between cycles.

    Returns the edges of each round, ``src, dst, steps, gone``: ``gone`` is the end
    that the round takes out, null where both stay. Loops are left out.
    """
    rounds: list[DataFrame] = []
    limit = 1
    e = edges.filter("src != dst").select("src", "dst", F.lit(1).alias("steps")).distinct()
    while True:
        turn = F.lit(len(rounds))
        ends = e.select(F.col("src").alias("gone"), F.col("dst").alias("_other"), F.lit(1).alias("_out")).unionByName(
            e.select(F.col("dst").alias("gone"), F.col("src").alias("_other"), F.lit(0).alias("_out")))
        # A node may go if its hash is below those of all its neighbours.
        going = ends.groupBy("gone").agg(
            F.sum("_out").alias("_outs"), F.count(F.lit(1)).alias("_all"),
            F.min(F.xxhash64("_other", turn)).alias("_least")).filter(
            (F.col("_outs") * (F.col("_all") - F.col("_outs")) <= limit * F.col("_all"))
            & (F.xxhash64("gone", turn) < F.col("_least")))
        links = stored(
            e.join(going.select(F.col("gone").alias("src"), F.col("gone").alias("_a")), "src", "left")
            .join(going.select(F.col("gone").alias("dst"), F.col("gone").alias("_b")), "dst", "left")
            .select("src", "dst", "steps", F.coalesce("_a", "_b").alias("gone")), folder, f"edges-{len(rounds)}")
        left, taken = links.agg(F.count(F.lit(1)), F.count("gone")).first()
        if left == 0:
            return rounds
        rounds.append(links)
        limit = 1 if taken else limit * 2
        bridges = _through(links).filter("before != after").select(
            F.col("before").alias("src"), F.col("after").alias("dst"), (F.col("steps_in") + F.col("steps_out")).alias("steps"))
        e = links.filter("gone IS NULL").select("src", "dst", "steps").unionByName(bridges).groupBy("src", "dst").agg(
            F.min("steps").alias("steps"))


def _through(links: DataFrame) -> DataFrame:
    """Ways through the nodes that a round takes out: ``gone, before, steps_in, after, steps_out``."""
    into = links.filter("gone = dst").select("gone", F.col("src").alias("before"), F.col("steps").alias("steps_in"))
    onward = links.filter("gone = src").select("gone", F.col("dst").alias("after"), F.col("steps").alias("steps_out"))
    return into.join(onward, "gone")


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """Fewest steps from each node back to itself, for nodes on a cycle.

    Nodes are taken out of the graph in rounds (:func:`_contraction`) and put back in
    reverse order. A node that comes back learns its distances from and to its neighbours
    from those between the neighbours. Only pairs on a common cycle have a way back.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "cycles")
    e = stored(edges.select("src", "dst").distinct(), folder, "edges")
    # Fewest steps from ``after`` back to ``before``; a node's own cycle where both are the same.
    back = PartTable(spark, f"{folder}/back")
    back.append(e.filter("src = dst").select(F.col("src").alias("before"), F.col("dst").alias("after"), F.lit(1).alias("back")))
    with steady_partitions(spark, e.count()):
        for links in reversed(_contraction(e, folder)):
            ways = _through(links)
            closed = ways.filter("before = after").withColumn("back", F.lit(0)).unionByName(
                ways.filter("before != after").join(back.read(), ["before", "after"]))
            whole = F.col("steps_in") + F.col("back") + F.col("steps_out")
            pairs = closed.select(F.explode(F.array(
                F.struct(F.col("gone").alias("before"), "after", (F.col("back") + F.col("steps_in")).alias("back")),
                F.struct("before", F.col("gone").alias("after"), (F.col("steps_out") + F.col("back")).alias("back")),
                F.struct(F.col("gone").alias("before"), F.col("gone").alias("after"), whole.alias("back")),
                # The neighbour's own way round, which the contraction drops as a loop.
                F.when(F.col("before") == F.col("after"), F.struct("before", "after", whole.alias("back"))))).alias("_p"))
            back.append(pairs.filter("_p IS NOT NULL").select("_p.*").groupBy("before", "after").agg(
                F.min("back").alias("back")))
    return back.read().filter("before = after").groupBy(F.col("before").alias("node")).agg(
        F.min("back").alias("cycle_length"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id of each undirected component.

    Labels start as the node's own id; each round every node takes the
    smallest label among itself and its neighbours, then jumps to its
    label's label, which roughly halves long chains.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    und = (edges.select("src", "dst")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .filter(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        offers = und.join(labels, und.src == labels.node).select(
            F.col("dst").alias("node"), "label")
        merged = (labels.unionByName(offers).groupBy("node")
                  .agg(F.min("label").alias("label")))
        hop = merged.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
        jumped = (merged.join(hop, merged.label == hop._l, "left")
                  .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


# Sketches that weigh as much as one edge in a task.
SKETCHES_PER_EDGE = 0.1


def merged_below(sketches: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node, the merged distinct-count sketch of all nodes it reaches.

    ``sketches`` has ``node, sketch`` (null where a node has none of its own) and
    names every node, ``edges`` has ``src, dst``. Returns ``node, members``, the estimate of the merged
    sketch. Nodes are taken out of the graph in rounds (:func:`_contraction`), leaving their
    sketches to the nodes above them; put back in reverse order, each is merged with the
    finished sketches of the nodes below it. So a sketch moves a few times, however long
    the paths are, and cycles need no care: merging a sketch twice changes nothing.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "merged-below")
    e = stored(edges.select("src", "dst").distinct(), folder, "edges")

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(F.when(F.count("sketch") > 0, F.hll_union_agg("sketch")).alias("sketch"))

    with steady_partitions(spark, int(e.count() / SKETCHES_PER_EDGE)):
        rounds = _contraction(e, folder)
        own, states = sketches.select("node", "sketch"), []
        for i, links in enumerate(rounds):
            ends = links.select(F.explode(F.array("src", "dst")).alias("node"), "gone").groupBy("node").agg(
                F.coalesce(F.max(F.col("gone") == F.col("node")), F.lit(False)).alias("goes"))
            # Nodes without edges are finished; ``goes`` is null for them.
            state = stored(own.join(ends, "node", "left"), folder, f"own-{i}")
            left_to = links.filter("gone = dst").select(F.col("dst").alias("node"), F.col("src").alias("_above")).join(
                state.filter("goes AND sketch IS NOT NULL"), "node").select(F.col("_above").alias("node"), "sketch")
            own = merged(state.filter("NOT goes").select("node", "sketch").unionByName(left_to))
            states.append(state)
        done = PartTable(spark, f"{folder}/done")
        done.append(own)
        for links, state in reversed(list(zip(rounds, states))):
            below = links.filter("gone = src").select(F.col("src").alias("_top"), F.col("dst").alias("node")).join(
                done.read().filter("sketch IS NOT NULL"), "node").select(F.col("_top").alias("node"), "sketch")
            done.append(merged(state.filter("goes IS NOT FALSE").select("node", "sketch").unionByName(below)))
    return done.read().select("node", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("members"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-12) -> DataFrame:
    """Power iteration of PageRank with dangling mass spread evenly.

    ``rank(v) = (1-d)/N + d * (sum over edges u->v of rank(u)/out(u)
    + dangling/N)``. Stops when the summed absolute change falls below
    ``tol``. The change starts at 2 at most and shrinks by ``damping`` a round,
    which bounds the rounds even where rounding keeps it above ``tol``. Edges are
    partitioned by source once and reused every round.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank")).limit(0)
    e = edges.select("src", "dst").distinct().checkpoint()
    with steady_partitions(spark, e.count()):
        return _ranked(nodes, e, n, damping, tol)


def _ranked(nodes: DataFrame, e: DataFrame, n: int, damping: float, tol: float) -> DataFrame:
    """The rounds of :func:`pagerank` over ``n`` nodes and distinct edges ``e``.
    Edges and ranks stay where they are; only summed contributions move."""
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = e.join(out, "src").select("src", "dst", (1.0 / F.col("_out")).alias("_w"))
    weighted = weighted.repartition("src").checkpoint()
    outdeg = nodes.select("node").join(out, nodes.node == out.src, "left").select(
        "node", F.coalesce("_out", F.lit(0)).alias("_out"))
    ranks = outdeg.select("node", "_out", F.lit(1.0 / n).alias("rank")).repartition("node").checkpoint()
    dangling = ranks.filter(F.col("_out") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(math.ceil(math.log(tol / 2, damping)) + 1):
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_w")).alias("_c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, ranks.node == contrib.dst, "left").select(
            "node", "_out",
            (F.lit(base) + damping * F.coalesce("_c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_prev"))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
                        F.sum(F.when(F.col("_out") == 0, F.col("rank"))).alias("dangling")
                        ).first()
        ranks = new.drop("_prev")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", "rank")
