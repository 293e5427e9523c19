"""Pattern matching over a ``Graph``: triplets, neighbours, chains and degrees.

Every operator is a join or aggregation over the edge tables, so Spark plans
it like any other query: label and type filters reach the scans, joins
shuffle on the shared node key, and counts combine map-side before the
shuffle. Nodes are keyed by ``(label, name)`` as in ``weftgraph.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftgraph.graph import Graph, scan_edges

DIRECTIONS = ("out", "in", "both")


def triplets(g: Graph, src_label: str | None = None, types: list[str] | None = None,
             dst_label: str | None = None, with_props: bool = True) -> DataFrame:
    """Edges ``(src_label)-[types]->(dst_label)``; ``None`` matches anything.

    Returns the edge columns of ``scan_edges`` (keys, ``type`` and, with
    ``with_props``, the edge properties).
    """
    edges = scan_edges(g, types, with_props=with_props)
    if src_label is not None:
        edges = edges.where(F.col("src_label") == src_label)
    if dst_label is not None:
        edges = edges.where(F.col("dst_label") == dst_label)
    return edges


def neighbors(g: Graph, anchors: DataFrame, direction: str = "both", types: list[str] | None = None,
              label: str | None = None) -> DataFrame:
    """Every edge touching an anchor node, seen from the anchor.

    ``anchors`` holds node names in its first column (of ``label`` when
    given). Returns ``(anchor, direction, type, neighbor_label, neighbor)``,
    where ``direction`` is ``out`` for edges leaving the anchor and ``in``
    for edges entering it; a self edge appears once in each direction.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    keys = anchors.select(F.col(anchors.columns[0]).alias("anchor")).distinct()
    edges = scan_edges(g, types, with_props=False)
    parts = []
    if direction in ("out", "both"):
        out = edges if label is None else edges.where(F.col("src_label") == label)
        parts.append(out.join(keys, F.col("src") == F.col("anchor"))
                     .select("anchor", F.lit("out").alias("direction"), "type",
                             F.col("dst_label").alias("neighbor_label"), F.col("dst").alias("neighbor")))
    if direction in ("in", "both"):
        inward = edges if label is None else edges.where(F.col("dst_label") == label)
        parts.append(inward.join(keys, F.col("dst") == F.col("anchor"))
                     .select("anchor", F.lit("in").alias("direction"), "type",
                             F.col("src_label").alias("neighbor_label"), F.col("src").alias("neighbor")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def match_chain(g: Graph, steps: list[tuple[str | None, list[str] | None, str | None]],
                names: list[str]) -> DataFrame:
    """Paths ``n0 -[t1]-> n1 -[t2]-> ... -> nk`` following ``steps``.

    Each step is ``(src_label, types, dst_label)``; consecutive steps join on
    the shared node, matched by label and name, and no path uses an edge
    twice. ``names`` gives k + 1 column names for the nodes and the result also has ``type1..typek``. One row per matching path; the
    work is the size of the matches, as in any multi-way join.
    """
    if len(names) != len(steps) + 1:
        raise ValueError("names must have one entry per node of the chain")
    path, ends = None, ("src_label", "src", "type", "dst_label", "dst")
    for i, (src_label, types, dst_label) in enumerate(steps, start=1):
        hop = triplets(g, src_label, types, dst_label, with_props=False).select(F.struct(*ends).alias(f"edge{i}"))
        if path is None:
            path = hop
            continue
        last, edge = F.col(f"edge{i - 1}"), F.col(f"edge{i}")
        path = path.join(hop, (last["dst_label"] == edge["src_label"]) & (last["dst"] == edge["src"]))
        for k in range(1, i):
            path = path.where(F.col(f"edge{k}") != edge)
    cols = [F.col("edge1.src").alias(names[0])]
    for i, name in enumerate(names[1:], start=1):
        cols += [F.col(f"edge{i}.type").alias(f"type{i}"), F.col(f"edge{i}.dst").alias(name)]
    return path.select(*cols)


def undirected(g: Graph, types: list[str] | None = None) -> DataFrame:
    """Every edge in both orientations: ``(a_label, a, type, b_label, b,
    orientation)`` with ``orientation`` ``forward`` or ``backward``. A self
    edge is listed once."""
    edges = scan_edges(g, types, with_props=False)
    forward = edges.select(F.col("src_label").alias("a_label"), F.col("src").alias("a"), "type",
                           F.col("dst_label").alias("b_label"), F.col("dst").alias("b"),
                           F.lit("forward").alias("orientation"))
    backward = (edges.where((F.col("src_label") != F.col("dst_label")) | (F.col("src") != F.col("dst")))
                .select(F.col("dst_label").alias("a_label"), F.col("dst").alias("a"), "type",
                        F.col("src_label").alias("b_label"), F.col("src").alias("b"),
                        F.lit("backward").alias("orientation")))
    return forward.unionByName(backward)


def _endpoint(edges: DataFrame, direction: str) -> DataFrame:
    if direction == "out":
        return edges.select(F.col("src_label").alias("label"), F.col("src").alias("name"),
                            F.col("dst").alias("other"))
    if direction == "in":
        return edges.select(F.col("dst_label").alias("label"), F.col("dst").alias("name"),
                            F.col("src").alias("other"))
    raise ValueError("direction must be 'out' or 'in'")


def degree(g: Graph, types: list[str] | None = None, direction: str = "out",
           label: str | None = None) -> DataFrame:
    """Edges per node in one direction: ``(label, name, degree)``; nodes
    without such edges are absent."""
    ends = _endpoint(scan_edges(g, types, with_props=False), direction)
    if label is not None:
        ends = ends.where(F.col("label") == label)
    return ends.groupBy("label", "name").agg(F.count("*").alias("degree"))


def distinct_neighbors(g: Graph, types: list[str] | None = None, direction: str = "out",
                       label: str | None = None) -> DataFrame:
    """Distinct nodes at the other end per node: ``(label, name, neighbors)``."""
    ends = _endpoint(scan_edges(g, types, with_props=False), direction)
    if label is not None:
        ends = ends.where(F.col("label") == label)
    return ends.groupBy("label", "name").agg(F.count_distinct("other").alias("neighbors"))


def optional_expand(nodes: DataFrame, edges: DataFrame, key: str = "name") -> DataFrame:
    """Left-outer expansion: every node with each of its edges (``src`` side),
    keeping nodes without edges once with null edge columns."""
    return nodes.join(edges.withColumnRenamed("src", key), key, "left")
