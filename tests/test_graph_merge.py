"""Storing and merging participation graphs on built battle reports: stored
edges and battles never change, new ones take their lowest-numbered report,
a repeated merge adds nothing, and every write is a new snapshot."""

import tempfile

from weftgraph.graph import GraphStore
from weftgraph.plans import participation
from weftgraph.plans.participation import (merge_into_store, stored_edges, store_participation_graph,
                                           typed_contests)
from weftgraph.sources.tables import CONTESTS


def report(number, name, attacker, defender, outcome, location="Ford", region="North", size="100",
           commander=None):
    row = {f.name: None for f in CONTESTS.fields}
    row.update(battle_number=number, name=name, year="299", attacker_1=attacker, defender_1=defender,
               attacker_outcome=outcome, location=location, region=region, attacker_size=size,
               attacker_commander=commander, battle_type="siege")
    return tuple(row[f.name] for f in CONTESTS.fields)


def frame(spark, rows):
    return typed_contests(spark.createDataFrame(rows, CONTESTS))


def edge_map(df):
    return {(r["src_label"], r["src"], r["type"], r["dst_label"], r["dst"]): r["outcome"] for r in df.collect()}


def test_merge_keeps_stored_and_adds_missing(spark):
    stored = [report(2, "Siege A", "Stark", "Lannister", "win", commander="Robb, Edmure")]
    # The batch repeats a stored edge with another outcome, adds a new battle
    # twice (the lower number must decide) and a report with a null location.
    batch = [report(3, "Siege A", "Stark", "Tully", "loss"),
             report(5, "Raid B", "Greyjoy", "Stark", "loss", size="7"),
             report(1, "Raid B", "Greyjoy", "Stark", "win", size="9"),
             report(7, "Camp C", "Bolton", None, None, location=None, region=None)]
    store = GraphStore(spark, tempfile.mkdtemp(prefix="merge-test-"))
    first = store_participation_graph(store, frame(spark, stored))
    before = edge_map(stored_edges(store, first))
    second = merge_into_store(store, frame(spark, batch))
    after = edge_map(stored_edges(store, second))

    assert first != second
    assert edge_map(stored_edges(store, first)) == before
    for key, outcome in before.items():
        assert after[key] == outcome
    assert after[("House", "Stark", "ATTACKER", "Battle", "Siege A")] == "win"
    assert after[("House", "Tully", "DEFENDER", "Battle", "Siege A")] == "win"
    assert after[("House", "Greyjoy", "ATTACKER", "Battle", "Raid B")] == "win"
    assert after[("House", "Stark", "DEFENDER", "Battle", "Raid B")] == "loss"
    assert after[("Battle", "Camp C", "IS_IN", "Location", "Unknown")] is None
    assert ("Location", "Unknown", "IS_IN", "Region", None) not in after
    battles = {r["name"]: r for r in store.read("participation").nodes["Battle"].collect()}
    assert battles["Siege A"]["attacker_size"] == 100
    assert battles["Raid B"]["attacker_size"] == 9

    # The second snapshot wrote only what the batch added.
    written = spark.read.parquet(f"{store.root}/participation/snapshots/{second}/edges")
    assert written.count() == len(after) - len(before)

    third = merge_into_store(store, frame(spark, batch))
    assert third == second
    assert store.snapshots("participation").count() == 2


def test_a_stored_graph_answers_like_the_raw_tables(spark, sf001, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graphs"))
    snapshot = participation.store_participation_graph(store, participation.read_contests(spark, sf001))
    g = store.read("participation", snapshot)
    for stored, job in ((participation.region_wins, participation.region_win_counts),
                        (participation.paths_from_leading_house, participation.house_shortest_paths),
                        (participation.leading_house_neighbors, participation.node_neighbors)):
        rows = sorted(map(tuple, stored(g).collect()))
        assert rows and rows == sorted(map(tuple, job(spark, sf001).collect()))
