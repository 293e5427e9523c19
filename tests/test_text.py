"""Text and value functions against plain Python on built rows, odd ones included."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from weftgraph.functions import text as X
from weftgraph.functions.values import integer_from_text, opposing_outcome
from weftgraph.operators.ordered import ordered_values
from weftgraph.plans import requests
from weftgraph.sources.tables import read_table


def py_clean(t):
    return (t or "").strip().lower()


def py_features(t, size=6):
    seed = sum(ord(c) for c in (t or ""))
    raw = [((seed + 17 * i) % 100) / 100 for i in range(size)]
    total = sum(raw) or 1
    return [round(v / total, 4) for v in raw]


def py_embed(t, size=12):
    v = [0.0] * size
    for w in re.findall(r"[a-z0-9-]+", (t or "").lower()):
        v[int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % size] += 1.0
    s = sum(v) or 1.0
    return [round(x / s, 4) for x in v]


ODD_TEXTS = ["  Hello\xa0World\t\n", "\x1c\x1fAbc\x1e", "ÉCOLE İstanbul ΣΑΣ", "emoji 😀 x", "", None,
             "  x 　", "a​b", "line one\r\nline two\n", "UPPER-case Words-123 ok-"]


def test_rounding_matches_python_round(spark):
    rnd = random.Random(5)
    values = [1 / 32, 1 / 160, 0.00005, 0.00015, 0.99995, 2 / 3, 0.0, 0.5]
    values += [rnd.randint(0, 40) / rnd.randint(1, 300) for _ in range(2000)]
    values += [k / 20000 for k in range(1, 20000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(X.round_to(F.col("x"))).collect()]
    assert got == [round(v, 4) for v in values]


def test_cleaning_tokens_and_features(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    rows = df.select(X.clean_text("t").alias("c"), X.tokenize("t").alias("k"),
                     X.checksum_features(X.clean_text("t")).alias("f"),
                     X.hash_embed(X.tokenize("t")).alias("e")).collect()
    for t, r in zip(ODD_TEXTS, rows):
        assert r["c"] == py_clean(t)
        assert r["k"] == re.findall(r"[a-z0-9-]+", (t or "").lower())
        assert r["f"] == py_features(py_clean(t))
        assert r["e"] == py_embed(t)


def test_cleaning_laws(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    once = df.select(X.clean_text("t").alias("c"))
    twice = once.select(X.clean_text("c").alias("c"))
    upper = df.select(X.clean_text(F.upper("t")).alias("c"))
    assert once.collect() == twice.collect()
    assert [r.c for r in upper.collect()] == [py_clean((t or "").upper()) for t in ODD_TEXTS]


def test_known_checksum_values(spark):
    df = spark.createDataFrame([("abc",), ("",)], "t string")
    assert [r[0] for r in df.select(X.checksum_features("t")).collect()] == [
        [0.2947, 0.0345, 0.0878, 0.1411, 0.1944, 0.2476], [0.0, 0.0667, 0.1333, 0.2, 0.2667, 0.3333]]


def test_integer_parsing(spark):
    texts = [" 1200", "~3000", "1,500", "unknown", "2.5e3", "800.0", "", None, "-7.9", "+5", "1e30", "\t42\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(integer_from_text("t")).collect()] == [
        1200, None, None, None, 2500, 800, None, None, -7, 5, None, 42]


def test_opposing_outcome(spark):
    df = spark.createDataFrame([("win",), ("loss",), (None,), ("WIN",)], "o string")
    assert [r[0] for r in df.select(opposing_outcome("o")).collect()] == ["loss", "win", "win", "win"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_question_checksum_features_match_python(spark, data_dir, folder):
    tables = data_dir(folder)
    got = {r["question_id"]: r["features"] for r in requests.question_checksum_features(spark, tables).collect()}
    rows = read_table(spark, tables, "questions").collect()
    assert got == {r["question_id"]: py_features(r["question"]) for r in rows}


def test_long_inner_white_space_is_cheap(spark):
    rows = spark.createDataFrame([(" a" + " " * 200_000 + "b \t",)], "t string")
    started = time.monotonic()
    assert rows.select(F.length(X.clean_text("t"))).first()[0] == 200_002
    assert time.monotonic() - started < 20


def test_integers_are_cut_not_rounded(spark):
    texts = ["0.9999999999999999999", "-1.99999999999999999999999", "12.5e1", "7.", "800.0", "9.9999999999999999999e0",
             "-12.99E-1", "0.00012345e6", "1e18", "1e19", "1e-99999999999", "92233720368547758079e-1", "0e99999999999"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(integer_from_text("t")).collect()
    assert [r[0] for r in got] == [0, -1, 125, None, 800, 9, -1, 123, 10**18, None, 0, 2**63 - 1, 0]


def test_one_trace_may_hold_very_many_errors(spark):
    rows = spark.range(200_000).selectExpr("'t' AS g", "id", "concat('s', id % 3) AS v")
    started = time.monotonic()
    values = ordered_values(rows.unionByName(rows), ["g"], "id", "v").first()["vs"]
    assert len(values) == 200_000 and values[:4] == ["s0", "s1", "s2", "s0"]
    assert time.monotonic() - started < 40
