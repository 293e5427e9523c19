"""Merging into stored telemetry and document graphs, on built rows."""

from datetime import datetime

from weftgraph.graph import EDGE_KEYS, GraphStore, scan_edges
from weftgraph.plans import telemetry
from weftgraph.sources.tables import ERROR_LOGS, SERVICE_DEPS, TASK_EVENTS

NOW = datetime(2026, 1, 1)


def event(seq, service, task, state, calls=None):
    return (seq, NOW, service, task, state, None, None, None, calls, None, None)


def error(seq, service, trace):
    return (seq, NOW, service, "ERROR", "failed", trace)


def contents(g):
    nodes = {label: sorted((tuple(r[c] for c in sorted(r.asDict())) for r in df.collect()), key=repr)
             for label, df in g.nodes.items()}
    return nodes, sorted(map(tuple, scan_edges(g, with_props=False).select(*EDGE_KEYS).collect()))


def test_arrivals_extend_the_stored_telemetry_graph(spark, tmp_path):
    old_events = [event(1, "a", "t1", "RUNNING"), event(2, "b", "t2", "RUNNING", ["a", None])]
    # The service of the second error is unknown until the batch names it.
    old_errors = [error(1, "a", "T"), error(2, "late", "T"), error(3, "a", None)]
    new_events = [event(5, "a", "t1", "STOPPED"), event(6, "late", "t3", "RUNNING"), event(6, "late", "t3", "RUNNING")]
    new_errors = [error(7, "b", "T"), error(8, "nobody", "T"), error(9, "b", "U"), error(9, "b", "U")]
    frames = {"events": lambda r: spark.createDataFrame(r, TASK_EVENTS),
              "errors": lambda r: spark.createDataFrame(r, ERROR_LOGS)}
    deps = spark.createDataFrame([("b", ["a", "db"])], SERVICE_DEPS)
    store = GraphStore(spark, str(tmp_path / "graphs"))
    telemetry.store_telemetry_graph(store, frames["events"](old_events), frames["errors"](old_errors), deps)
    expected = contents(telemetry.build_telemetry_graph(
        frames["events"](old_events + new_events), frames["errors"](old_errors + new_errors), deps))
    for _ in range(2):  # the second time nothing is new
        telemetry.merge_arrivals(store, frames["events"](new_events), frames["errors"](new_errors))
        assert contents(store.read("telemetry")) == expected
    telemetry.merge_arrivals(store, frames["events"]([]), frames["errors"]([]))
    assert contents(store.read("telemetry")) == expected


def test_late_errors_are_put_in_their_place(spark, tmp_path):
    batches = [[error(2, "a", "T"), error(6, "b", "T"), error(4, "a", "U"), error(9, "b", "V")],
               [error(5, "b", "T"), error(7, "a", "U"), error(8, "a", "T")],
               [error(1, "b", "T"), error(3, "a", "T"), error(10, "a", "V"), error(5, "b", "T")]]
    frame = lambda rows: spark.createDataFrame(rows, ERROR_LOGS)
    events = spark.createDataFrame([event(1, "a", "t1", "RUNNING"), event(2, "b", "t2", "RUNNING")], TASK_EVENTS)
    deps = spark.createDataFrame([("b", ["a"])], SERVICE_DEPS)
    store = GraphStore(spark, str(tmp_path / "graphs"))
    telemetry.store_telemetry_graph(store, events, frame(batches[0]), deps)
    for part in (1, 2):
        telemetry.merge_arrivals(store, events.limit(0), frame(batches[part]))
        whole = telemetry.build_telemetry_graph(events, frame(sum(batches[:part + 1], [])), deps)
        assert contents(store.read("telemetry")) == contents(whole)
