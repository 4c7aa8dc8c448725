"""Graph walks over issue links as iterated joins.

The algorithms advance one step per Spark job and cut the lineage after every
step with a reliable checkpoint in the shared checkpoint folder, so the plan
stays small however many steps the walk takes and a lost executor recomputes
only the last step.

* ``reach`` is a breadth-first search from many starts at once: the frontier
  (start, node, depth) is joined to the edges on ``node`` and anti-joined with
  what each start has already reached, so each pair is found once, at its least
  depth, and cycles end the walk.
* ``reach_counts`` walks the same way for all nodes at once, with what each node
  has reached packed into 64-bit words, where only the number of nodes is asked.
* ``schedule`` lets every node start after all that it depends on, level by level.
* ``components`` labels every vertex with the least key of its connected
  component by alternating large-star and small-star rounds, which contract
  every component into a star around its least vertex in O(log n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena import session


def cut(df: DataFrame) -> DataFrame:
    """The rows, checkpointed in the shared folder, so that what follows has a short plan."""
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reach(edges: DataFrame, starts: DataFrame):
    """Every (start, node) pair with node reachable from start by one or more edges.

    ``edges`` has columns (src, dst) and should be distinct; ``starts`` has
    column ``start``. Returns ``(pairs, cycles)``: pairs (start, node, depth)
    with the least number of edges, the start itself never included, and the
    starts that can reach themselves.
    """
    e = cut(edges.select("src", "dst"))
    frontier = starts.select("start").distinct().join(
        e, F.col("start") == F.col("src")
    ).select("start", F.col("dst").alias("node"))
    cycles = [frontier.filter(F.col("node") == F.col("start")).select("start")]
    frontier = cut(frontier.filter(F.col("node") != F.col("start")).distinct()
                    .withColumn("depth", F.lit(1)))
    reached = [frontier]
    # Every step is checkpointed, so ``visited`` is a union of checkpointed
    # steps: its plan stays a flat list of scans however long the walk is.
    visited = frontier.select("start", "node")
    depth = 1
    while True:
        depth += 1
        step = frontier.join(e, F.col("node") == F.col("src")).select(
            "start", F.col("dst").alias("node")
        )
        cycles.append(step.filter(F.col("node") == F.col("start")).select("start"))
        fresh = step.filter(F.col("node") != F.col("start")).distinct().join(
            visited, ["start", "node"], "left_anti"
        ).withColumn("depth", F.lit(depth))
        fresh = cut(fresh)
        if fresh.isEmpty():
            break
        reached.append(fresh)
        visited = visited.unionByName(fresh.select("start", "node"))
        frontier = fresh
    pairs = reached[0]
    for r in reached[1:]:
        pairs = pairs.unionByName(r)
    cyc = cycles[0]
    for c in cycles[1:]:
        cyc = cyc.unionByName(c)
    return pairs, cyc.distinct()


def _numbered(edges: DataFrame) -> DataFrame:
    """Every target with the 64-bit ``word`` and the ``own`` bit in it that stand for it.

    Targets are numbered in the order of their keys, so that those of one project, which are mostly reached together,
    share words. The numbers have gaps between partitions, which costs nothing.
    """
    targets = edges.select(F.col("dst").alias("target")).distinct().sort("target")
    number = F.monotonically_increasing_id()
    return cut(targets.select("target", number.alias("number"))).select(
        "target", F.shiftright("number", 6).alias("word"), F.expr("shiftleft(1L, CAST(number & 63 AS INT))").alias("own")
    )


def reach_counts(edges: DataFrame) -> DataFrame:
    """For every ``src``: how many other nodes it reaches, how far the farthest is, and whether it reaches itself.

    ``edges`` has distinct pairs (src, dst). Returns ``node``, ``reachable``, ``max_depth`` (the greatest of the least
    numbers of edges, null if only the node itself is reached) and ``on_cycle``.

    In round d, a node takes over what its direct targets first reached in round d - 1 and keeps what is new to it. Up to
    64 targets are one row (node, word, bits) and rows are combined by ``bit_or`` before they are shuffled, so pairs of
    nodes are never written one by one.
    """
    e = cut(edges.select("src", "dst"))
    numbers = _numbered(e)
    fresh = cut(e.join(numbers, F.col("dst") == F.col("target")).groupBy(F.col("src").alias("node"), "word").agg(
        F.bit_or("own").alias("bits")
    ).withColumn("depth", F.lit(1)))
    reached = fresh
    none = F.lit(0).cast("bigint")
    while not fresh.isEmpty():
        depth = fresh.select("depth").first()[0] + 1
        step = e.join(fresh.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "word", F.col("bits").alias("new"), none.alias("old")
        )
        known = reached.select("node", "word", none.alias("new"), F.col("bits").alias("old"))
        bits = F.bit_or("new").bitwiseAND(F.bitwise_not(F.bit_or("old")))
        fresh = cut(step.unionByName(known).groupBy("node", "word").agg(bits.alias("bits")).filter("bits != 0")
                    .withColumn("depth", F.lit(depth)))
        reached = reached.unionByName(fresh)
    own = numbers.select(F.col("target").alias("node"), "word", "own")
    others = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("own", none))))
    return reached.join(own, ["node", "word"], "left").withColumn("others", others).groupBy("node").agg(
        F.sum("others").alias("reachable"),
        F.max(F.when(F.col("others") > 0, F.col("depth"))).alias("max_depth"),
        F.coalesce(F.bool_or(F.col("bits").bitwiseAND(F.col("own")) != 0), F.lit(False)).alias("on_cycle"),
    )


def schedule(nodes: DataFrame, edges: DataFrame, today) -> DataFrame:
    """Earliest end of every node once it waits for the nodes that it depends on.

    ``nodes`` has ``node``, ``start`` and ``days`` (from start to end), ``edges`` distinct pairs (src depends on dst)
    of them. A node starts on the later of its own start and the day after the latest end among its dependencies, and
    ends no earlier than ``today``. Returns ``node``, ``end`` and ``waits_for``, the dependency that sets its start
    (the least key of several), null if none does. Nodes on a cycle, and all that depend on one, are left out.

    Each round settles the nodes whose dependencies are all settled. Only nodes that still wait, and the edges
    between them, are carried on, so the rounds get smaller and their number is the length of the longest chain.
    """
    def settled(ready: DataFrame) -> DataFrame:
        late = F.col("latest.end") >= F.col("start")
        begin = F.when(late, F.date_add("latest.end", 1)).otherwise(F.col("start"))
        end = F.greatest(today, F.date_add(begin, F.col("days")))
        return ready.select("node", end.alias("end"), F.when(late, F.col("latest.node")).alias("waits_for"))

    # ``latest`` sorts by the latest end first, then by the least key.
    none = F.lit(None).cast("struct<before: int, node: string, end: date>")
    waiting = edges.select(F.col("src").alias("node")).distinct()
    done = cut(settled(nodes.join(waiting, "node", "left_anti").withColumn("latest", none)))
    open_nodes = cut(nodes.join(waiting, "node", "left_semi").withColumn("latest", none))
    open_edges, rounds = cut(edges.select("src", "dst")), [done]
    while not open_nodes.isEmpty():
        met = open_edges.join(done.select(F.col("node").alias("dst"), "end"), "dst")
        latest = F.min(F.struct((-F.unix_date("end")).alias("before"), F.col("dst").alias("node"), "end"))
        met = met.groupBy(F.col("src").alias("node")).agg(latest.alias("new"))
        open_edges = cut(open_edges.join(done.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))
        left = open_edges.select(F.col("src").alias("node"), F.lit(True).alias("waits")).distinct()
        known = open_nodes.join(met, "node", "left").join(left, "node", "left")
        known = cut(known.withColumn("latest", F.least("latest", "new")).drop("new"))
        done = cut(settled(known.filter(F.col("waits").isNull())))
        if done.isEmpty():
            break
        rounds.append(done)
        open_nodes = known.filter(F.col("waits")).drop("waits")
    out = rounds[0]
    for more in rounds[1:]:
        out = out.unionByName(more)
    return out


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _with_least(pairs: DataFrame) -> DataFrame:
    """The pairs (u, v) with ``m``, the least ``v`` of their ``u``.

    The neighbours of a vertex lie in up to 64 parts by their hash, and its least neighbour is sent to the parts that
    exist (a bit each in ``parts``). So no task gets all neighbours of a hub, and a vertex with few gets few copies.
    """
    parted = pairs.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(64)).cast("int"))
    low = parted.groupBy("u").agg(F.min("v").alias("m"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
    existing = F.expr("explode(filter(sequence(0, 63), p -> getbit(parts, p) = 1))")
    return parted.join(low.select("u", "m", existing.alias("part")), ["u", "part"]).drop("part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the least vertex of its neighbourhood."""
    return _with_least(_both_ways(edges)).filter(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.least("m", "u").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the least of them."""
    lower = _with_least(_both_ways(edges).filter(F.col("v") < F.col("u")))
    linked = lower.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return linked.filter(F.col("a") != F.col("b")).distinct()


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component) with component the least vertex id of v's connected component.

    ``vertices`` has column ``v``; ``edges`` (a, b) are taken as undirected.
    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which needs O(log n) rounds
    whatever the diameter; each round is a handful of partial aggregates and
    joins, and is checkpointed. At the fixed point every component is a star
    around its least vertex.
    """
    current = cut(edges.select("a", "b").filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        nxt = cut(_small_star(_large_star(current)))
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    centre = _both_ways(current).groupBy(F.col("u").alias("v")).agg(
        F.least(F.min("v"), F.col("u")).alias("component")
    )
    return vertices.select("v").distinct().join(centre, "v", "left").select(
        "v", F.coalesce(F.col("component"), F.col("v")).alias("component")
    )
