"""Property tests: order-dependent operators give the same answer however
the rows are partitioned and sliced, and match a plain Python definition."""

import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weftgraph.operators.ordered import latest_per_key, link_next
from weftgraph.plans import participation

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(0, 9)),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def copies_of_one_record(rows):
    """Rows equal in (group, seq) must be copies: keep the first value seen."""
    seen = {}
    for g, s, v in rows:
        seen.setdefault((g, s), v)
    return [(g, s, v) for (g, s), v in seen.items()]


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6), width=st.integers(1, 70))
def test_link_next_ignores_partitioning_and_slicing(spark, rows, parts, width):
    rows = copies_of_one_record(rows)
    df = spark.createDataFrame(rows + rows[:3], "g string, seq bigint, v bigint").repartition(parts)
    got = {(r["g"], r["seq"]): (r["next"]["seq"], r["next"]["v"]) if r["next"] else None
           for r in link_next(df, ["g"], "seq", ["v"], slice_width=width).collect()}
    groups = defaultdict(list)
    for g, s, v in rows:
        groups[g].append((s, v))
    want = {}
    for g, items in groups.items():
        items.sort()
        for (s, _), nxt in zip(items, items[1:] + [None]):
            want[(g, s)] = nxt
    assert got == want


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_latest_per_key_ignores_partitioning(spark, rows, parts):
    rows = copies_of_one_record(rows)
    df = spark.createDataFrame(rows, "g string, seq bigint, v bigint").repartition(parts, F.col("seq"))
    got = {r["g"]: (r["seq"], r["v"]) for r in latest_per_key(df, ["g"], "seq", ["v"]).collect()}
    want = {}
    for g, s, v in rows:
        if g not in want or s > want[g][0]:
            want[g] = (s, v)
    assert got == want


def test_a_query_reads_only_the_columns_behind_its_edges(spark, sf001):
    plan = participation.attacker_win_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan)[1].split(",")
    assert {c.split("#")[0] for c in read} == {"name", "battle_number", "attacker_outcome",
                                               "attacker_1", "attacker_2", "attacker_3", "attacker_4"}
