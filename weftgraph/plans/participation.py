"""Participation graph: battle reports turned into a property graph.

Graph shape::

    House  -ATTACKER|DEFENDER-> Battle                       (edge: outcome)
    Person -ATTACKER_COMMANDER|DEFENDER_COMMANDER-> Battle   (edge: outcome)
    Person -ATTACKER_KING|DEFENDER_KING-> Battle             (edge: outcome)
    Battle -IS_IN-> Location -IS_IN-> Region

Every role of a report is unpivoted independently in one pass (one
``explode`` per report), so a missing list never hides another role. One
aggregation then collapses repeated edges, the report with the lowest
``battle_number`` deciding the outcome.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weftgraph.functions.text import split_names
from weftgraph.functions.values import integer_from_text, opposing_outcome
from weftgraph.graph import EDGE_KEYS, Graph, GraphStore, keep_types, scan_edges, split_by_type
from weftgraph.operators.match import degree, distinct_neighbors, match_chain, neighbors, triplets
from weftgraph.operators.ordered import earliest_per_key, global_rank
from weftgraph.operators.traverse import pair_paths, shortest_paths
from weftgraph.session import checkpoint_dir, new_run_id, work_dir
from weftgraph.sources.files import read_csv_table
from weftgraph.sources.tables import CONTESTS, read_table

ROLE_TYPES = ["ATTACKER", "DEFENDER"]
PERSON_TYPES = ["ATTACKER_COMMANDER", "DEFENDER_COMMANDER", "ATTACKER_KING", "DEFENDER_KING"]
EDGE_TYPES = ROLE_TYPES + PERSON_TYPES + ["IS_IN"]
UNKNOWN_LOCATION = "Unknown"
BATTLE_PROPS = ["year", "summer", "major_death", "major_capture", "note", "battle_type",
                "attacker_size", "defender_size"]
NODE_LABELS = ["Battle", "House", "Person", "Location", "Region"]


# ---------------------------------------------------------------- reading

def typed_contests(raw: DataFrame) -> DataFrame:
    """Cast year and the two troop sizes leniently to integers."""
    return (raw.withColumn("year", integer_from_text("year"))
            .withColumn("attacker_size", integer_from_text("attacker_size"))
            .withColumn("defender_size", integer_from_text("defender_size")))


def read_contests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_contests(read_table(spark, tables_dir, "contests"))


# ---------------------------------------------------------------- construction

def _assertion(src_label: str, src: Column, etype: str, dst_label: str, dst: Column,
               outcome: Column) -> Column:
    return F.struct(F.lit(src_label).alias("src_label"), src.alias("src"), F.lit(etype).alias("type"),
                    F.lit(dst_label).alias("dst_label"), dst.alias("dst"),
                    outcome.cast("string").alias("outcome"))


def edge_assertions(contests: DataFrame, types: list[str] = EDGE_TYPES) -> DataFrame:
    """Every edge of ``types`` each report asserts, before deduplication. Only
    the columns behind these types are read.

    Columns: ``src_label, src, type, dst_label, dst, outcome, battle_number``.
    Null slots, empty names and null regions assert nothing; a null location
    becomes ``Unknown``.
    """
    battle = F.col("name")
    attacker = F.col("attacker_outcome")
    defender = opposing_outcome("attacker_outcome")
    location = F.coalesce(F.col("location"), F.lit(UNKNOWN_LOCATION))

    houses = [_assertion("House", F.col(f"attacker_{i}"), "ATTACKER", "Battle", battle, attacker)
              for i in range(1, 5)]
    houses += [_assertion("House", F.col(f"defender_{i}"), "DEFENDER", "Battle", battle, defender)
               for i in range(1, 5)]
    places = [_assertion("Battle", battle, "IS_IN", "Location", location, F.lit(None)),
              _assertion("Location", location, "IS_IN", "Region", F.col("region"), F.lit(None))]

    def people(column: str, sep: str, etype: str, outcome: Column) -> Column:
        return F.transform(split_names(column, sep),
                           lambda n: _assertion("Person", n, etype, "Battle", battle, outcome))

    by_type = {
        "ATTACKER": F.array(*houses[:4]),
        "DEFENDER": F.array(*houses[4:]),
        "ATTACKER_COMMANDER": people("attacker_commander", ",", "ATTACKER_COMMANDER", attacker),
        "DEFENDER_COMMANDER": people("defender_commander", ",", "DEFENDER_COMMANDER", defender),
        "ATTACKER_KING": people("attacker_king", "/", "ATTACKER_KING", attacker),
        "DEFENDER_KING": people("defender_king", "/", "DEFENDER_KING", defender),
        "IS_IN": F.array(*places),
    }
    wanted = F.concat(*[by_type[t] for t in types])
    return (contests.select("battle_number", F.explode(wanted).alias("a"))
            .select("a.*", "battle_number")
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def collapse_edges(assertions: DataFrame) -> DataFrame:
    """One row per distinct edge; the lowest ``battle_number`` decides outcome."""
    return earliest_per_key(assertions, EDGE_KEYS, "battle_number", ["outcome"]).drop("battle_number")


def battle_nodes(contests: DataFrame) -> DataFrame:
    """One Battle per name with the properties of its lowest-numbered report."""
    return earliest_per_key(contests.where(F.col("name").isNotNull()), ["name"], "battle_number",
                            BATTLE_PROPS).select("name", *BATTLE_PROPS)


def participation_edges(contests: DataFrame, types: list[str] = EDGE_TYPES) -> DataFrame:
    """The distinct edges of ``types`` with their outcome."""
    return collapse_edges(edge_assertions(contests, types)).select(*EDGE_KEYS, "outcome")


def graph_nodes(edges: DataFrame, battles: DataFrame) -> DataFrame:
    """Every node as ``(label, name)``: battles and edge endpoints."""
    return (edges.select(F.col("src_label").alias("label"), F.col("src").alias("name"))
            .unionByName(edges.select(F.col("dst_label").alias("label"), F.col("dst").alias("name")))
            .unionByName(battles.select(F.lit("Battle").alias("label"), "name"))
            .distinct())


def graph_from_tables(edges: DataFrame, battles: DataFrame, types: list[str] = EDGE_TYPES) -> Graph:
    """Split the combined edge and node tables into per-type and per-label tables."""
    nodes = graph_nodes(edges, battles)
    tables = {lb: nodes.where(F.col("label") == lb).select("name") for lb in NODE_LABELS if lb != "Battle"}
    tables["Battle"] = battles
    return Graph(tables, split_by_type(edges, types), edge_source=edges)


def build_participation_graph(contests: DataFrame, types: list[str] = EDGE_TYPES) -> Graph:
    """The graph from typed battle reports, as lazy DataFrames; with ``types``,
    only the part that has these edges."""
    return graph_from_tables(participation_edges(contests, types), battle_nodes(contests), types)


def _present(g: Graph) -> Graph:
    """Drop empty node and edge tables so a stored graph lists only what exists.

    One aggregate job finds the edge types and endpoint labels in use; its
    result is bounded by the number of labels and types, not by the data.
    """
    kinds = F.array(F.concat(F.lit("label:"), "src_label"), F.concat(F.lit("label:"), "dst_label"),
                    F.concat(F.lit("type:"), "type"))
    found = {r["k"] for r in scan_edges(g, with_props=False).select(F.explode(kinds).alias("k"))
             .distinct().collect()}
    labels = {k.split(":", 1)[1] for k in found if k.startswith("label:")}
    if not g.nodes["Battle"].isEmpty():
        labels.add("Battle")
    types = {k.split(":", 1)[1] for k in found if k.startswith("type:")}
    return keep_types(g, labels, types)


def _materialized(edges: DataFrame, battles: DataFrame) -> Graph:
    """Checkpoint the combined edge and battle tables once, so the
    per-label and per-type writes read the checkpoint, not their inputs."""
    checkpoint_dir(edges.sparkSession)
    return _present(graph_from_tables(edges.checkpoint(eager=True), battles.checkpoint(eager=True)))


def materialized_graph(contests: DataFrame) -> Graph:
    """The graph of typed reports, ready to be stored table by table."""
    return _materialized(participation_edges(contests), battle_nodes(contests))


# ---------------------------------------------------------------- incremental merge

def missing_from(stored: Graph, batch: DataFrame) -> Graph:
    """What a batch of typed reports adds to a stored graph.

    Stored edges keep their outcome and stored battles their properties;
    only edges and nodes that the stored graph lacks are returned, taking
    the batch report with the lowest number.
    """
    edges = participation_edges(batch)
    if stored.edges:
        edges = edges.join(scan_edges(stored, with_props=False), EDGE_KEYS, "left_anti")
    battles = battle_nodes(batch)
    if "Battle" in stored.nodes:
        battles = battles.join(stored.nodes["Battle"].select("name"), "name", "left_anti")
    new = _materialized(edges, battles)
    nodes = {label: table.join(stored.nodes[label].select("name"), "name", "left_anti")
             if label in stored.nodes and label != "Battle" else table for label, table in new.nodes.items()}
    return Graph(nodes, new.edges, new.edge_source)


# ---------------------------------------------------------------- analytics

def role_edges(g: Graph, types: list[str] = ROLE_TYPES) -> DataFrame:
    """House-to-Battle role edges as ``(house, type, battle, outcome)``."""
    return (scan_edges(g, types).where(F.col("src_label") == "House")
            .select(F.col("src").alias("house"), "type", F.col("dst").alias("battle"), "outcome"))


def win_ratio(g: Graph) -> DataFrame:
    """Per house: winning role edges, distinct battles and their ratio."""
    return (role_edges(g).groupBy("house")
            .agg(F.sum(F.when(F.col("outcome") == "win", 1).otherwise(0)).cast("bigint").alias("wins"),
                 F.count_distinct("battle").alias("battles"))
            .withColumn("ratio", F.col("wins").cast("double") / F.col("battles")))


def leading_house(g: Graph) -> DataFrame:
    """One-row DataFrame: the house with the most ATTACKER edges."""
    counts = role_edges(g, ["ATTACKER"]).groupBy("house").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("house").asc()).limit(1).select("house")


def label_counts(g: Graph) -> DataFrame:
    nodes = graph_nodes(scan_edges(g, with_props=False), g.nodes["Battle"])
    return nodes.groupBy("label").agg(F.count("*").alias("nodes"))


def property_profile(edges: DataFrame, battles: DataFrame) -> DataFrame:
    """Non-null counts of every property of every node label and edge type:
    ``(kind, name, property, filled)``, only properties with values. Battles
    have properties of their own, all other nodes a name."""
    def filled(kind: str, table: DataFrame, name: Column, props: list[str]) -> DataFrame:
        counts = table.groupBy(name.alias("name")).agg(*[F.count(c).alias(f"_{c}") for c in props])
        each = F.array(*[F.struct(F.lit(c).alias("property"), F.col(f"_{c}").alias("filled")) for c in props])
        return counts.select(F.lit(kind).alias("kind"), "name", F.explode(each).alias("p")).select("kind", "name", "p.*")

    others = graph_nodes(edges, battles).where("label <> 'Battle'").select("label", F.col("name").alias("node"))
    named = (others.groupBy("label").agg(F.count("node").alias("filled"))
             .select(F.lit("node").alias("kind"), F.col("label").alias("name"), F.lit("name").alias("property"), "filled"))
    return (filled("edge", edges, F.col("type"), ["outcome"])
            .unionByName(filled("node", battles.withColumn("label", F.lit("Battle")), F.col("label"), battles.columns))
            .unionByName(named).where(F.col("filled") > 0))


# ---------------------------------------------------------------- jobs over a tables folder

def _graph(spark: SparkSession, tables_dir: str, types: list[str] = EDGE_TYPES) -> Graph:
    return build_participation_graph(read_contests(spark, tables_dir), types)


def contest_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battle reports with year and troop sizes as integers."""
    return read_contests(spark, tables_dir).select(
        "battle_number", "name", "year", "attacker_size", "defender_size")


def participation_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the participation graph; return its stored edges."""
    g = materialized_graph(read_contests(spark, tables_dir))
    store = GraphStore(spark, work_dir(spark) + "/graphs")
    snap = store.write(g, "participation")
    return scan_edges(store.read("participation", snap)).select(*EDGE_KEYS, "outcome")


def load_battle_files(store: GraphStore, path: str, name: str = "participation", line_end: str | None = None) -> DataFrame:
    """Load battle reports from headed CSV files.

    The typed rows are written as a table beside the stored graphs, and the
    participation graph is built from it and stored. Returns the table, in
    which empty text is null and all other text is as in the files.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in CONTESTS.fields])
    raw = read_csv_table(store.spark, path, text, line_end=line_end)
    typed = typed_contests(raw.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])
                           .withColumn("battle_number", integer_from_text("battle_number")))
    table = f"{store.root}/{name}_reports/{new_run_id()}"
    typed.write.parquet(table)
    reports = store.spark.read.schema(typed.schema).parquet(table)
    store_participation_graph(store, reports, name)
    return reports


def store_participation_graph(store: GraphStore, contests: DataFrame, name: str = "participation") -> str:
    """Build the graph of typed reports and store it as a new snapshot."""
    return store.write(materialized_graph(contests), name)


def merge_into_store(store: GraphStore, batch: DataFrame, name: str = "participation") -> str:
    """Merge a batch of typed reports into the current snapshot of ``name``.

    Only what is missing is written, as a snapshot on top of the one it
    reads; its id is returned. A batch that adds nothing writes nothing.
    """
    current = store.current(name)
    new = missing_from(store.read(name, current), batch)
    return store.write(new, name, onto=current) if new.nodes or new.edges else current


def stored_edges(store: GraphStore, snapshot: str, name: str = "participation") -> DataFrame:
    """Edges of one stored snapshot with their outcome."""
    return scan_edges(store.read(name, snapshot)).select(*EDGE_KEYS, "outcome")


def graph_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes per label."""
    return label_counts(_graph(spark, tables_dir))


def graph_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total node count."""
    return label_counts(_graph(spark, tables_dir)).agg(F.sum("nodes").cast("bigint").alias("nodes"))


def graph_edge_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges per type."""
    return scan_edges(_graph(spark, tables_dir), with_props=False).groupBy("type").agg(
        F.count("*").alias("edges"))


def house_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ATTACKER and DEFENDER edges per house."""
    return degree(_graph(spark, tables_dir, ROLE_TYPES), ROLE_TYPES, "out", "House").select(
        F.col("name").alias("house"), F.col("degree").alias("edges"))


def house_degree_above(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Houses with more than ``n`` role edges."""
    return house_degree(spark, tables_dir).where(F.col("edges") > n)


def house_distinct_contests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct battles per house on either side."""
    return distinct_neighbors(_graph(spark, tables_dir, ROLE_TYPES), ROLE_TYPES, "out", "House").select(
        F.col("name").alias("house"), F.col("neighbors").alias("battles"))


def attacker_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning ATTACKER edges per house (0 allowed)."""
    return role_edges(_graph(spark, tables_dir, ["ATTACKER"]), ["ATTACKER"]).groupBy("house").agg(
        F.sum(F.when(F.col("outcome") == "win", 1).otherwise(0)).cast("bigint").alias("wins"))


def house_win_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per house: wins, distinct battles and their ratio."""
    return win_ratio(_graph(spark, tables_dir, ROLE_TYPES))


def house_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Houses ranked by wins, then ratio (both descending), then name."""
    ranked = global_rank(win_ratio(_graph(spark, tables_dir, ROLE_TYPES)),
                         [F.col("wins").desc(), F.col("ratio").desc(), F.col("house").asc()])
    return ranked.select(F.col("rank").cast("int"), "house", "wins", "battles", "ratio")


def top_winning_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The house with the most winning edges, with its ratio."""
    return (win_ratio(_graph(spark, tables_dir, ROLE_TYPES)).orderBy(F.col("wins").desc(), F.col("house").asc()).limit(1)
            .select("house", F.col("ratio").alias("win_ratio"), "wins"))


def large_contests(spark: SparkSession, tables_dir: str, threshold: int = 50000) -> DataFrame:
    """Battles whose combined troop size exceeds ``threshold``."""
    battles = battle_nodes(read_contests(spark, tables_dir))
    total = F.coalesce("attacker_size", F.lit(0)) + F.coalesce("defender_size", F.lit(0))
    return battles.select("name", total.cast("bigint").alias("total")).where(F.col("total") > threshold)


def _battles_of_type(g: Graph, battle_type: str) -> DataFrame:
    return g.nodes["Battle"].where(F.col("battle_type") == battle_type).select(F.col("name").alias("battle"))


def contest_participants(spark: SparkSession, tables_dir: str, battle_type: str = "ambush") -> DataFrame:
    """House-to-battle edges of battles of one type."""
    g = _graph(spark, tables_dir, ROLE_TYPES)
    return role_edges(g).join(_battles_of_type(g, battle_type), "battle", "left_semi").select(
        "house", "type", "battle")


def commander_battles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons who commanded on either side, with role and battle."""
    sides = ["ATTACKER_COMMANDER", "DEFENDER_COMMANDER"]
    return triplets(_graph(spark, tables_dir, sides), "Person", sides, "Battle", with_props=False).select(
        F.col("src").alias("person"), "type", F.col("dst").alias("battle"))


def leading_house_neighbors(g: Graph) -> DataFrame:
    """Every edge touching the leading house of a built or stored graph."""
    return neighbors(g, leading_house(g), "both", label="House")


def node_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge touching the leading house, with direction and neighbour."""
    return leading_house_neighbors(_graph(spark, tables_dir))


def _house_locations(g: Graph) -> DataFrame:
    located = (scan_edges(g, ["IS_IN"]).where(F.col("src_label") == "Battle")
               .select(F.col("src").alias("battle"), F.col("dst").alias("location")))
    return role_edges(g).join(located, "battle").select("house", "type", "battle", "location", "outcome")


def _house_location_matches(g: Graph) -> DataFrame:
    return match_chain(g, [("House", ROLE_TYPES, "Battle"), ("Battle", ["IS_IN"], "Location")],
                       ["house", "battle", "location"])


def house_location_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House -role-> Battle -IS_IN-> Location matches."""
    return _house_location_matches(_graph(spark, tables_dir, [*ROLE_TYPES, "IS_IN"])).select(
        "house", F.col("type1").alias("type"), "battle", "location")


def distinct_house_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (house, location) pairs where the house fought."""
    return _house_location_matches(_graph(spark, tables_dir, [*ROLE_TYPES, "IS_IN"])).select("house", "location").distinct()


def region_wins(g: Graph) -> DataFrame:
    """Role edges and wins per (region, house) through battle and location, of
    a graph just built or read from a store."""
    regions = (scan_edges(g, ["IS_IN"]).where(F.col("src_label") == "Location")
               .select(F.col("src").alias("location"), F.col("dst").alias("region")))
    chains = _house_locations(g).join(regions, "location").select(
        "region", "house", "type", "battle", "outcome").distinct()
    return chains.groupBy("region", "house").agg(
        F.count("*").alias("edges"),
        F.sum(F.when(F.col("outcome") == "win", 1).otherwise(0)).cast("bigint").alias("wins"))


def region_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role edges and wins per (region, house)."""
    return region_wins(_graph(spark, tables_dir, [*ROLE_TYPES, "IS_IN"]))


def ties_between_regions(g: Graph) -> DataFrame:
    """How often two chains from region to region lead through one house:
    ``(region, other, matches, houses)``.

    A chain is House -role-> Battle -> Location -> Region, and the two chains of
    a match share no edge. Matches are counted without being listed: all pairs of
    chains of a house, less those with a common edge, each kind counted from how
    many chains go through the edge. Pairs that share two edges were taken off
    twice and are added again. Work and shuffles follow the number of chains.
    """
    regions = (scan_edges(g, ["IS_IN"]).where(F.col("src_label") == "Location")
               .select(F.col("src").alias("location"), F.col("dst").alias("region")))
    checkpoint_dir(regions.sparkSession)
    chains = (_house_locations(g).join(regions, "location").select("house", "type", "battle", "location", "region")
              .distinct().checkpoint())

    def pairs(sign: int, *shared: str) -> DataFrame:
        """Pairs of chains of a house that agree in ``shared``, by their regions."""
        keys = ["house", *shared]
        first = chains.groupBy(*dict.fromkeys([*keys, "region"])).agg(F.count("*").alias("n"))
        if "region" in shared:
            both = first.select("house", "region", F.col("region").alias("other"), (F.col("n") * F.col("n")).alias("n"))
        else:
            second = first.select(*keys, F.col("region").alias("other"), F.col("n").alias("m"))
            both = first.join(second, keys).select("house", "region", "other", (F.col("n") * F.col("m")).alias("n"))
        return both.groupBy("house", "region", "other").agg((F.lit(sign) * F.sum("n")).alias("n"))

    counted = reduce(DataFrame.unionByName, [
        pairs(1), pairs(-1, "type", "battle"), pairs(-1, "battle", "location"), pairs(-1, "location", "region"),
        pairs(1, "type", "battle", "location"), pairs(1, "battle", "location", "region")])
    return (counted.groupBy("house", "region", "other").agg(F.sum("n").alias("n")).where("n > 0")
            .groupBy("region", "other").agg(F.sum("n").alias("matches"), F.count("*").alias("houses")))


def region_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely regions are tied by houses that fought in both."""
    return ties_between_regions(_graph(spark, tables_dir, [*ROLE_TYPES, "IS_IN"]))


def labelled_adjacency(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` of every edge in both orientations, nodes as ``label:name``."""
    key_src = F.concat_ws(":", "src_label", "src")
    key_dst = F.concat_ws(":", "dst_label", "dst")
    return (edges.select(key_src.alias("src"), key_dst.alias("dst"))
            .unionByName(edges.select(key_dst.alias("src"), key_src.alias("dst"))))


def paths_between(g: Graph, pairs: DataFrame, max_hops: int = 5) -> DataFrame:
    """Shortest undirected path for each pair of nodes, of a graph just built or
    read from a store: ``(source, target, hops, path)``.

    ``pairs`` has ``source_label``, ``source``, ``target_label`` and ``target``.
    Pairs more than ``max_hops`` edges apart are left out.
    """
    keys = pairs.select(F.concat_ws(":", "source_label", "source").alias("source"),
                        F.concat_ws(":", "target_label", "target").alias("target"))
    name = "substring({0}, locate(':', {0}) + 1)"
    return (pair_paths(labelled_adjacency(scan_edges(g, with_props=False)), keys, max_hops)
            .select(F.expr(name.format("source")).alias("source"), F.expr(name.format("target")).alias("target"),
                    "hops", "path"))


def paths_from_leading_house(g: Graph, max_hops: int = 5) -> DataFrame:
    """Shortest undirected path from the leading house to every other house, of
    a graph just built or read from a store."""
    adjacency = labelled_adjacency(scan_edges(g, with_props=False))
    source = leading_house(g).select(F.concat(F.lit("House:"), "house").alias("source"))
    paths = shortest_paths(adjacency, source, max_hops=max_hops)
    return (paths.where((F.col("hops") > 0) & F.col("node").startswith("House:"))
            .select(F.expr("substring(source, 7)").alias("source"),
                    F.expr("substring(node, 7)").alias("target"),
                    F.col("hops").cast("int"), "path"))


def house_shortest_paths(spark: SparkSession, tables_dir: str, max_hops: int = 5) -> DataFrame:
    """Shortest undirected path from the leading house to every other house.
    The edges are worked out once, for choosing the house and for the walk."""
    contests = read_contests(spark, tables_dir)
    checkpoint_dir(spark)
    edges = participation_edges(contests).checkpoint()
    return paths_from_leading_house(graph_from_tables(edges, battle_nodes(contests)), max_hops)


def graph_preview(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` nodes by label, then name."""
    g = _graph(spark, tables_dir)
    nodes = graph_nodes(scan_edges(g, with_props=False), g.nodes["Battle"])
    return nodes.orderBy("label", "name").limit(n)


def path_preview(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` one-edge paths, every edge taken in both directions."""
    edges = scan_edges(_graph(spark, tables_dir), with_props=False)
    order = ["start_label", "start_name", "type", "end_label", "end_name"]
    forward = edges.select("src_label", "src", "type", "dst_label", "dst").toDF(*order).withColumn("forward", F.lit(True))
    backward = edges.select("dst_label", "dst", "type", "src_label", "src").toDF(*order).withColumn("forward", F.lit(False))
    return forward.unionByName(backward).orderBy(*order).limit(n)


def graph_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts per (source label, type, target label)."""
    return scan_edges(_graph(spark, tables_dir), with_props=False).groupBy(
        "src_label", "type", "dst_label").agg(F.count("*").alias("edges"))


def property_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property name in use anywhere in the graph."""
    return keys_by_kind(spark, tables_dir).select("property").distinct()


def keys_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties in use per node label and edge type, with fill counts. Edges
    and battles are worked out once each and profiled from there."""
    contests = read_contests(spark, tables_dir)
    checkpoint_dir(spark)
    return property_profile(participation_edges(contests).checkpoint(), battle_nodes(contests).checkpoint())


def edge_property_maps(spark: SparkSession, tables_dir: str, battle_type: str = "razing") -> DataFrame:
    """Role edges into battles of one type, with a map of their set properties."""
    g = _graph(spark, tables_dir, ROLE_TYPES)
    matched = role_edges(g).join(_battles_of_type(g, battle_type), "battle", "left_semi")
    props = F.map_filter(F.create_map(F.lit("outcome"), F.col("outcome")), lambda k, v: v.isNotNull())
    return matched.select("house", "type", "battle", props.alias("props"))


def region_year_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battles per region and year: how many, their combined troop sizes and
    the share the attackers won.

    Each battle counts once, with the region, year, sizes and outcome of its
    lowest-numbered report; battles without a region or year are left out.
    ``attacker_win_share`` counts an unknown outcome as not won.
    """
    reports = read_contests(spark, tables_dir).where(F.col("name").isNotNull())
    battles = earliest_per_key(reports, ["name"], "battle_number",
                               ["region", "year", "attacker_outcome", "attacker_size", "defender_size"])
    troops = F.coalesce("attacker_size", F.lit(0)) + F.coalesce("defender_size", F.lit(0))
    won = F.when(F.col("attacker_outcome") == "win", 1).otherwise(0)
    return (battles.where(F.col("region").isNotNull() & F.col("year").isNotNull())
            .groupBy("region", "year")
            .agg(F.count("*").alias("battles"), F.sum(troops).cast("bigint").alias("troops"),
                 (F.sum(won) / F.count("*")).alias("attacker_win_share")))


def house_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who meets whom in battle, per ordered pair of houses.

    Returns ``(house, other, against, together, wins)``: distinct battles
    fought on opposite sides, on the same side, and won against the other. A
    house on both sides of a battle meets itself there. Each house's roles in
    a battle are folded into one row before houses are paired.
    """
    edges = role_edges(_graph(spark, tables_dir, ROLE_TYPES))

    def fought(side: str) -> Column:
        return F.max(F.col("type") == side)

    def won(side: str) -> Column:
        return F.max((F.col("type") == side) & F.coalesce(F.col("outcome") == "win", F.lit(False)))

    sides = edges.groupBy("battle", "house").agg(
        fought("ATTACKER").alias("attacked"), fought("DEFENDER").alias("defended"),
        won("ATTACKER").alias("won_attack"), won("DEFENDER").alias("won_defence"))
    others = sides.select("battle", F.col("house").alias("other"), F.col("attacked").alias("other_attacked"),
                          F.col("defended").alias("other_defended"))
    facing = (F.col("attacked") & F.col("other_defended")) | (F.col("defended") & F.col("other_attacked"))
    beside = ((F.col("attacked") & F.col("other_attacked")) | (F.col("defended") & F.col("other_defended"))) & (
        F.col("house") != F.col("other"))
    beaten = (F.col("won_attack") & F.col("other_defended")) | (F.col("won_defence") & F.col("other_attacked"))
    return (sides.join(others, "battle").where(facing | beside).groupBy("house", "other")
            .agg(F.count_if(facing).alias("against"), F.count_if(beside).alias("together"),
                 F.count_if(beaten).alias("wins")))
