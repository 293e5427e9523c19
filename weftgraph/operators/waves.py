"""Cycles and layers of a directed graph of any depth.

Both operators shorten paths as they go, so the rounds grow with the logarithm
of the length of a chain or cycle and not with the length itself. Each round is
cut from the lineage with a reliable checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.session import checkpoint_dir

_HASH_DIGITS = 16


def _round(df: DataFrame, open_: str) -> tuple[DataFrame, int]:
    """The rows of one round, cut from the lineage, and how many of them meet
    ``open_``. A checkpoint alone keeps the estimated size of its plan, which
    joins multiply from round to round; cached rows have their real size."""
    rows = df.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    return rows, rows.agg(F.count_if(F.expr(open_))).first()[0]


def _shuffled(node: str) -> Column:
    """A name that sorts in random order; the node follows the hash digits."""
    return F.concat(F.lpad(F.hex(F.xxhash64(node)), _HASH_DIGITS, "0"), F.col(node))


def _least_reachable(links: DataFrame) -> DataFrame:
    """(``node``, ``ahead``, ``behind``) for links (``a``, ``b``): the least node
    that each one reaches, and the least that reaches it, itself included.

    A node learns from its neighbours and from the node it knows as least so
    far. Names sort in random order, so each such jump passes on average a fixed
    share of the way already known.
    """
    ways = (links.select(F.lit(True).alias("on"), "a", "b")
            .unionByName(links.select(F.lit(False).alias("on"), F.col("b").alias("a"), F.col("a").alias("b"))))
    ends = ways.select("on", F.explode(F.array("a", "b")).alias("node")).distinct()
    known, news = _round(ends.withColumn("low", F.col("node")), "true")
    while news:
        low = known.select("on", F.col("node").alias("b"), "low")
        told = ways.join(low, ["on", "b"]).select("on", F.col("a").alias("node"), "low")
        jumped = (known.withColumnRenamed("low", "b").join(low, ["on", "b"]).select("on", "node", "low"))
        heard = told.unionByName(jumped).groupBy("on", "node").agg(F.min("low").alias("heard"))
        before = known
        known, news = _round(known.join(heard, ["on", "node"], "left").select(
            "on", "node", F.least("low", "heard").alias("low"), (F.col("heard") < F.col("low")).alias("news")), "news")
        before.unpersist()
    return known.groupBy("node").agg(F.min(F.when(F.col("on"), F.col("low"))).alias("ahead"),
                                     F.min(F.when(~F.col("on"), F.col("low"))).alias("behind"))


def _trimmed(links: DataFrame) -> DataFrame:
    """Links without those that start where none ends or end where none starts."""
    begin = links.join(links.select(F.col("b").alias("a")), "a", "left_semi")
    return begin.join(begin.select(F.col("a").alias("b")), "b", "left_semi").select("a", "b")


def _contracted(links: DataFrame, left: int) -> tuple[DataFrame, list[DataFrame]]:
    """The few of ``links`` (``a``, ``b``; ``left`` rows) that remain when nodes
    with one way in or one way out have joined the node at its other end, and the
    links of those nodes in each round.

    Every cycle through such a node passes its neighbour too, so the cycles of all
    others stay as they are. Nodes without a way in or out lie on no cycle and go.
    The rounds look at ways in and ways out by turns. A coin, new in each round,
    sees to it that no node joins one that moves itself. It ends when two rounds
    together take away less than a tenth.
    """
    rounds, sizes = [], [left]
    while left and (len(sizes) < 3 or left < 0.9 * sizes[-3]):
        start, end = ("b", "a") if len(rounds) % 2 else ("a", "b")

        def coin(node: str) -> Column:
            return F.pmod(F.xxhash64(node, F.lit(len(rounds))), F.lit(3)) > 0

        entered = links.groupBy(F.col(end).alias("node")).agg(F.count("*").alias("n"), F.min(start).alias("before"))
        single = entered.select(F.col("node").alias("before"), (F.col("n") == 1).alias("single"))
        joins = (F.col("n") == 1) & coin("node") & ~(F.col("single") & coin("before"))
        # Only nodes that start a link but end none have no row, and what follows them alone goes too.
        fate = (entered.join(single, "before", "left").where("n > 1 OR single IS NOT NULL")
                .select("node", F.when(joins, F.col("before")).alias("into")))
        moved, left = _round(links.join(fate.toDF("a", "a_into"), "a").join(fate.toDF("b", "b_into"), "b"),
                             "coalesce(a_into, a) <> coalesce(b_into, b)")
        links = moved.selectExpr("coalesce(a_into, a) AS a", "coalesce(b_into, b) AS b").where("a <> b").distinct()
        rounds.append(moved.where(f"{start}_into IS NOT NULL").select(
            F.col(start).alias("node"), F.col(f"{start}_into").alias("into"), F.col(end).alias("next")))
        sizes.append(left)
    return links, rounds


def _expanded(groups: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """``groups`` (``node``, ``group``; a node not listed is its own group) with the
    nodes that joined others in ``rounds``. Such a node is in the group of the one
    it joined if one of its links leads back into that group."""
    for links in reversed(rounds):
        back = (links.join(groups.toDF("into", "home"), "into", "left").join(groups.toDF("next", "reached"), "next", "left")
                .select("node", F.coalesce("home", "into").alias("group"), F.coalesce("reached", "next").alias("reached"))
                .where("group = reached").select("node", "group").distinct())
        found, n = _round(back, "true")
        if n:
            groups = groups.unionByName(found)
    return groups


def cycles(edges: DataFrame) -> DataFrame:
    """(``node``, ``cycle``) for every node that lies on a cycle of two or more
    nodes of ``edges`` (``src``, ``dst``; text).

    Nodes that reach each other share ``cycle``, the smallest of their names.
    The graph is first made small by joining nodes to neighbours, and those that
    joined are looked at again at the end. In what is left, nodes whose least
    reachable node also reaches them are in its group. All others can only be
    grouped with nodes that have both least nodes in common, so links between
    different ones go, and the search starts again on the rest.
    """
    checkpoint_dir(edges.sparkSession)
    few, rounds = _contracted(*_round(edges.where("src <> dst").distinct()
                                      .select(_shuffled("src").alias("a"), _shuffled("dst").alias("b")), "true"))
    links, left = _round(_trimmed(few), "true")
    found = [links.select(F.col("a").alias("node"), F.col("b").alias("group")).limit(0)]
    while left:
        known, _ = _round(_least_reachable(links), "true")
        found.append(known.where("ahead = behind AND node <> ahead").select("node", F.col("ahead").alias("group")))
        open_ = known.where("ahead <> behind")
        alike = (links.join(open_.withColumnRenamed("node", "a"), "a")
                 .join(open_.withColumnRenamed("node", "b"), ["b", "ahead", "behind"]).select("a", "b"))
        links, left = _round(_trimmed(alike), "true")
    groups = _expanded(reduce(DataFrame.unionByName, found), rounds)
    members = (groups.select("group", F.explode(F.array("node", "group")).alias("node")).distinct()
               .withColumn("node", F.expr(f"substring(node, {_HASH_DIGITS + 1})")))
    return members.join(members.groupBy("group").agg(F.min("node").alias("cycle")), "group").select("node", "cycle")


def layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(``node``, ``layer``): 1 for nodes without outgoing edges, else 1 more
    than the highest layer an edge leads to. The graph has no cycles.

    An edge says by how much the layer of its source is at least higher. An edge
    to a node with at most one edge of its own is replaced by what that node's
    edges say, which settles the lowest layers and halves chains.
    """
    checkpoint_dir(nodes.sparkSession)
    floor = nodes.select(F.col("node").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1).alias("up"))
    steps, left = _round(floor.unionByName(edges.select("src", "dst", F.lit(1).alias("up"))), "dst is not null")
    while left:
        simple = (steps.groupBy(F.col("src").alias("dst"))
                  .agg(F.count("dst").alias("n"), F.max(F.when(F.col("dst").isNull(), F.col("up"))).alias("least"),
                       F.max("dst").alias("next"), F.max(F.when(F.col("dst").isNotNull(), F.col("up"))).alias("more"))
                  .where("n <= 1"))
        said = F.when(F.col("least").isNull(), F.array(F.struct("dst", "up"))).otherwise(F.array(
            F.struct(F.lit(None).cast("string").alias("dst"), (F.col("up") + F.col("least")).alias("up")),
            F.struct(F.col("next").alias("dst"), (F.col("up") + F.col("more")).alias("up"))))
        before = steps
        steps, left = _round(steps.join(simple, "dst", "left").select("src", F.explode(said).alias("step"))
                             .select("src", "step.dst", "step.up").where("up is not null")
                             .groupBy("src", "dst").agg(F.max("up").alias("up")), "dst is not null")
        before.unpersist()
    return steps.select(F.col("src").alias("node"), F.col("up").alias("layer"))
