"""Streaming jobs equal their batch forms across a restart, on built rows
arriving as files: late rows, redelivered copies and a hot key included."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from weftgraph.graph import GraphStore
from weftgraph.plans import requests, telemetry
from weftgraph.sources.keyed import KeyedTable
from weftgraph.sources.tables import SCHEMAS
from weftgraph.streaming import pipelines as P
from weftgraph.streaming.sources import file_stream

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def land(spark, rows, table, folder, part):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/part-{part:03d}")


def event(seq, task, event_name, service="svc-a", minute=0, deps=None):
    return (seq, T0 + dt.timedelta(minutes=minute), service, task, event_name, None, 1, 2, deps, None, None)


def test_task_state_stream_equals_batch_across_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-task-")
    first = [event(1, "t1", "PENDING"), event(2, "t1", "RUNNING"), event(5, "t2", "RUNNING", "svc-b")]
    # A late row of lower seq, a copy of seq 2 and a newer state for t2.
    second = [event(4, "t1", "STOPPED"), event(3, "t1", "PENDING"), event(2, "t1", "RUNNING"),
              event(6, "t2", "STOPPED", "svc-b")]
    land(spark, first, "task_events", base + "/landing", 0)
    def run():
        source = file_stream(spark, base + "/landing/*", "task_events", pattern="*.parquet")
        P.finish(P.task_state_stream(source, base + "/state", base + "/ckpt"))
    run()
    land(spark, second, "task_events", base + "/landing", 1)
    run()
    batch = telemetry.latest_task_state(spark.createDataFrame(first + second, SCHEMAS["task_events"]))
    assert sorted(P.current_task_state(spark, base + "/state").collect()) == sorted(batch.collect())


def test_small_update_writes_a_small_share(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    schema = spark.range(0).selectExpr("'' AS key", "id AS at", "id AS value").schema
    table = KeyedTable(spark, root, ["key"], "at", schema, buckets=64)
    assert table.read().isEmpty()
    rows = lambda ids, at: spark.createDataFrame([(f"k{i}", at, i * at) for i in ids], schema)
    assert table.upsert(rows(range(2000), 5)) == 64
    assert table.upsert(rows([7, 2000], 6)) <= 2
    assert table.upsert(rows([8, 9], 4)) <= 2  # older than what is stored
    assert table.upsert(rows([], 9)) == 0
    expected = {f"k{i}": i * 5 for i in range(2000)} | {"k7": 42, "k2000": 12000}
    got = table.read().collect()
    assert {r["key"]: r["value"] for r in got} == expected and len(got) == 2001
    # A broken-off write leaves a version without content.
    os.makedirs(f"{root}/versions/{99:012d}/_temporary")
    assert table.read().count() == 2001
    table.upsert(rows([1], 9))
    assert table.read().where("key = 'k1'").first()["value"] == 9


def error(seq, trace, service, minute):
    return (seq, T0 + dt.timedelta(minutes=minute), service, "ERROR", "boom", trace)


def test_trace_chain_stream_equals_event_time_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-chain-")
    first = [error(1, "tr-1", "a", 0), error(2, "tr-1", "b", 5), error(3, "tr-2", "c", 1)]
    # Out of order in event time, a copy, a gap above 30 minutes, no trace.
    second = [error(5, "tr-1", "d", 3), error(2, "tr-1", "b", 5), error(6, "tr-1", "e", 50),
              error(7, None, "x", 6), error(8, "tr-2", "c", 2)]
    # Event time only advances through rows that carry a trace id, so the
    # closing row is the lone error of a trace of its own: it yields no link.
    closing = [error(9, "tr-end", "end", 60 * 24)]
    def run():
        source = file_stream(spark, base + "/landing/*", "error_logs", pattern="*.parquet", max_files_per_trigger=1)
        P.finish(P.trace_chain_stream(source, base + "/out", base + "/ckpt"))
    land(spark, first, "error_logs", base + "/landing", 0)
    run()
    land(spark, second, "error_logs", base + "/landing", 1)
    land(spark, closing, "error_logs", base + "/landing", 2)
    run()
    run()
    got = spark.read.schema(P.LINK_SCHEMA).parquet(base + "/out")
    want = telemetry.event_time_chain(spark.createDataFrame(first + second, SCHEMAS["error_logs"]))
    assert sorted(got.collect()) == sorted(want.collect())
    assert ("tr-1", 1, "a", 5, "d") in [tuple(r) for r in got.collect()]


def links_of(spark, parts, closing):
    """Links written when each part arrives in a run of its own, and the plans of these runs."""
    base, plans = tempfile.mkdtemp(prefix="stream-chain-"), []
    for i, part in enumerate([*parts, closing, None]):
        if part:
            land(spark, part, "error_logs", base + "/landing", i)
        source = file_stream(spark, base + "/landing/*", "error_logs", pattern="*.parquet")
        query = P.trace_chain_stream(source, base + "/out", base + "/ckpt")
        P.finish(query)
        plans.append(query._jsq.explainInternal(False))
    written = spark.read.schema(P.LINK_SCHEMA).parquet(base + "/out").collect()
    return sorted((r["from_seq"], r["to_seq"]) for r in written), "".join(plans)


def test_trace_chain_stream_at_the_gap_and_behind_the_watermark(spark):
    just_over = 30 + 1 / 60_000_000  # a microsecond more than the gap
    first = [error(1, "even", "a", 0), error(2, "even", "b", 30), error(3, "over", "a", 0), error(4, "over", "b", just_over),
             error(5, "tie", "b", 7), error(6, "tie", "a", 7), error(7, "open", "a", 100), error(8, "clock", "x", 170)]
    # Event time is now at minute 110: 9 and 12 are too late, 10 still follows 7, and 11 comes after a copy of 10.
    second = [error(9, "open", "late", 105), error(10, "open", "b", 111), error(12, "even", "late", 31)]
    third = [error(10, "open", "b", 111), error(11, "open", "c", 125)]
    got, _ = links_of(spark, [first, second, third], [error(99, "end", "end", 60 * 24)])
    assert got == [(1, 2), (5, 6), (7, 10), (10, 11)]


def test_trace_chain_stream_follows_a_trace_that_never_pauses(spark):
    # An error every 7 minutes for a day, dealt over three arrivals, the later half of each pair first.
    rows = [error(i, "busy", f"s{i % 3}", 7 * i) for i in range(200)]
    parts = [[r for pair in zip(part[1::2], part[::2]) for r in pair] for part in (rows[:70], rows[70:140], rows[140:])]
    got, plans = links_of(spark, parts, [error(999, "end", "end", 60 * 72)])
    assert got == [(i, i + 1) for i in range(199)]
    assert "StateStore" in plans and "Pandas" not in plans  # no call of Python for every trace


def test_request_validation_stream_drops_copies_across_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-req-")
    rows = [(1, T0, "r1", '{"features": [1, 2, 3, 4]}'), (2, T0, "r2", '{"features": [1]}'),
            (3, T0, "r1", "not json")]
    land(spark, rows, "predict_requests", base + "/landing", 0)
    def run():
        source = file_stream(spark, base + "/landing/*", "predict_requests", pattern="*.parquet")
        P.finish(P.request_validation_stream(source, base + "/out", base + "/ckpt"))
    run()
    land(spark, [rows[0], (4, T0, "r2", '{"features": [4, 3, 2, 1]}')], "predict_requests", base + "/landing", 1)
    run()
    out = spark.read.parquet(base + "/out")
    batch = requests.validate_requests(spark.createDataFrame(rows + [(4, T0, "r2", '{"features": [4, 3, 2, 1]}')],
                                                             SCHEMAS["predict_requests"]))
    cols = ["request_id", "accepted", "features", "reason"]
    assert sorted(out.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    assert out.where(F.col("status") == "quarantined").select("body").count() == 2


def test_telemetry_stream_keeps_metrics_current_across_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-metrics-")
    deps = spark.createDataFrame([("svc-a", ["svc-c"])], SCHEMAS["service_deps"])
    store = GraphStore(spark, base + "/graphs")
    none_yet = [spark.createDataFrame([], SCHEMAS[t]) for t in ("task_events", "error_logs")]
    telemetry.store_telemetry_graph(store, *none_yet, deps)
    # The second part repeats an error, and names a service that has failed before.
    events = [[event(1, "t1", "RUNNING"), event(2, "t2", "RUNNING")],
              [event(3, "t1", "STOPPED"), event(4, "t3", "RUNNING", "svc-b")]]
    errors = [[error(1, "T", "svc-a", 0), error(2, "T", "svc-b", 1)], [error(2, "T", "svc-b", 1), error(3, "T", "svc-a", 2)]]
    for part in range(2):
        land(spark, events[part], "task_events", base + "/events", part)
        land(spark, errors[part], "error_logs", base + "/errors", part)
        P.finish(P.telemetry_stream(file_stream(spark, base + "/events/*", "task_events", pattern="*.parquet"),
                                    file_stream(spark, base + "/errors/*", "error_logs", pattern="*.parquet"),
                                    store.root, base + "/ckpt"))
        whole = telemetry.build_telemetry_graph(
            spark.createDataFrame(sum(events[:part + 1], []), SCHEMAS["task_events"]),
            spark.createDataFrame(sum(errors[:part + 1], []), SCHEMAS["error_logs"]), deps)
        assert sorted(store.read("telemetry").nodes["Service"].collect()) == sorted(whole.nodes["Service"].collect())
