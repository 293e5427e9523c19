"""Errors after stops: a hub that many services depend on stops often."""

import datetime as dt

from weftgraph.plans.telemetry import cascades_after_stops

START = dt.datetime(2026, 2, 1, 12, 0)


def joined_rows(df):
    """Rows that the largest join of a plan put out in its last run."""
    def walk(node):
        name = node.nodeName()
        inner = node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan() if "QueryStage" in name else None
        found = [int(node.metrics().apply("numOutputRows").value())] if "Join" in name else []
        children = [inner] if inner is not None else [node.children().apply(i) for i in range(node.children().size())]
        return found + [n for child in children for n in walk(child)]
    return max(walk(df._jdf.queryExecution().executedPlan()))


def test_stops_of_a_hub_do_not_multiply_by_the_services_behind_it(spark):
    """Made-up telemetry: 1,500 services depend on a hub with 400 stops, but few of them log errors."""
    deps = spark.range(1500).selectExpr("concat('s', id) AS src", "'hub' AS dst")
    stops = [(i, "hub", START + dt.timedelta(minutes=i)) for i in range(400)]
    errors = [(1, "s1", START + dt.timedelta(minutes=30)), (2, "s2", START + dt.timedelta(minutes=30)),
              (3, "s1", START + dt.timedelta(minutes=31)), (4, "hub", START + dt.timedelta(minutes=59)),
              (5, "other", START + dt.timedelta(minutes=31)), (6, "s2", START + dt.timedelta(minutes=90))]
    columns = "seq bigint, service string, ts timestamp"
    found = cascades_after_stops(spark.createDataFrame(stops, columns), spark.createDataFrame(errors, columns), deps)
    got = {r["seq"]: (r["errors"], list(r["services"])) for r in found.collect()}
    want = {}
    for seq, _, ts in stops:
        fits = sorted((at, e, s) for e, s, at in errors if s != "other" and ts <= at <= ts + dt.timedelta(minutes=30))
        want[seq] = (len(fits), list(dict.fromkeys(s for _, _, s in fits)))
    assert got == want
    assert joined_rows(found) < 10_000
