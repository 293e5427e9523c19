"""The snapshot store: a graph whose edge tables are slices of one edge
frame is written in one pass, every type read back equals its slice, a type
without rows still reads back as an empty table, and a graph given as
separate tables round-trips the same way."""

import tempfile

from pyspark.sql import functions as F

from weftgraph.graph import Graph, GraphStore, scan_edges, split_by_type

EDGE_SCHEMA = "src_label string, src string, type string, dst_label string, dst string, weight bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_one_pass_edges_round_trip_with_an_empty_type(spark):
    edges = spark.createDataFrame([
        ("A", "a1", "LINKS", "B", "b1", 3),
        ("A", "a1", "LINKS", "B", "b1", None),  # repeated edge, null property
        ("A", "a2", "LINKS", "B", "b1", 1),
        ("B", "b1", "OWNS", "A", "a1", 7),
        ("B", "b1", "OTHER", "A", "a1", 9),  # a type the graph does not list
    ], EDGE_SCHEMA)
    nodes = {"A": spark.createDataFrame([("a1",), ("a2",)], "name string"),
             "B": spark.createDataFrame([("b1",)], "name string")}
    types = ["LINKS", "OWNS", "EMPTY"]
    g = Graph(nodes, split_by_type(edges, types), edge_source=edges)

    store = GraphStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    back = store.read("g", store.write(g, "g"))

    assert back.types == sorted(types)
    for etype in types:
        assert back.edges[etype].columns == g.edges[etype].columns
        assert rows(back.edges[etype]) == rows(g.edges[etype])
    assert back.edges["EMPTY"].count() == 0
    assert rows(scan_edges(back)) == rows(scan_edges(g))
    assert rows(scan_edges(g)) == rows(edges.where(F.col("type") != "OTHER"))


def test_separate_tables_round_trip(spark):
    links = spark.createDataFrame([("A", "a1", "B", "b1")], "src_label string, src string, dst_label string, dst string")
    g = Graph({"A": spark.createDataFrame([("a1",)], "name string")}, {"LINKS": links})
    store = GraphStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    back = store.read("g", store.write(g, "g"))
    assert rows(back.edges["LINKS"]) == rows(links)
    assert rows(back.nodes["A"]) == [("a1",)]
