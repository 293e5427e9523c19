"""Request validation and the text chain on built request bodies."""

import json

import pytest
from pyspark.sql import functions as F

from weftgraph.functions.records import json_member_text
from weftgraph.plans import requests
from weftgraph.sources.tables import read_table
from weftgraph.streaming import jobs as streams
from test_text import py_clean, py_features

# Made-up request bodies covering the malformed shapes a scorer receives.
BODIES = [
    (1, '{"features": [1, 2.5, -3e-1, 4]}', True),
    (2, '{"features":[1,2,3,4],"client":"probe"}', True),
    (3, '{"features": [1, 2, 3]}', False),
    (4, '{"features": [1, 2, 3, "4"]}', False),
    (5, '{"features": null}', False),
    (6, '{"feature": [1, 2, 3, 4]}', False),
    (7, '{"features": [1, 2, 3, 4', False),
    (8, None, False),
    (9, '[1, 2, 3, 4]', False),
    (10, '{"features": [1, 2, 3, null]}', False),
    (11, '{"features": [1, 2, 3, true]}', False),
    (12, '{"features":[1,2,3,4]} trailing', False),
    (13, '{"features":[1,2,3,4]}}', False),
    (14, "{'features':[1,2,3,4]}", False),
    (15, '{"features":"[1,2,3,4]"}', False),
    (16, '{"features":[1,2,3,4]}] [', False),
    (17, '{"features":[1,2,3,4]}, {}', False),
    (18, ' {"features" : [1, 2, 3, 4] }\n', True),
    (1, '{"features": [1, 2.5, -3e-1, 4]}', True),
]


def test_validation_accepts_only_four_numbers(spark):
    df = spark.createDataFrame([(i, None, "r", b) for i, b, _ in BODIES],
                               "request_id bigint, received_at timestamp, replica string, body string")
    got = {r["request_id"]: r for r in requests.validate_requests(df).collect()}
    assert len(got) == 18
    for rid, body, ok in BODIES:
        assert got[rid]["accepted"] is ok
        assert (got[rid]["reason"] is None) == ok
        if ok:
            assert got[rid]["features"] == [float(v) for v in json.loads(body)["features"]]
        else:
            assert got[rid]["features"] is None


def test_text_chain_on_odd_bodies(spark):
    # made-up text bodies: numbers, nulls, escapes, padding, non-objects
    bodies = [(1, '{"text": "  Hello\\u00e9 \\t"}'), (2, '{"text": 354}'), (3, '{"text": null}'),
              (4, '{"comment": "x"}'), (5, '"just a string"'), (6, None), (7, '{"text": "ABC"}'), (8, '{"text": 1.50}'), (9, '{"a": {"text": 2}, "text" : 1e5}'),
              (10, '{"text": "a"} b')]
    df = spark.createDataFrame([(i, None, b) for i, b in bodies], "request_id bigint, received_at timestamp, body string")
    got = {r["request_id"]: r for r in requests.text_chain(df).collect()}
    expected_text = {1: "  Helloé \t", 2: "354", 3: "", 4: "", 7: "ABC", 8: "1.50", 9: "1e5"}
    for rid, text in expected_text.items():
        assert got[rid]["is_object"]
        assert got[rid]["cleaned"] == py_clean(text)
        assert got[rid]["features"] == py_features(py_clean(text))
        assert got[rid]["prediction"] == "positive"
    assert not any(got[i]["is_object"] for i in (5, 6, 10))


def test_text_batch_matches_python(spark, data_dir):
    tables = data_dir("odd")
    got = {r["request_id"]: r for r in requests.text_inference_batch(spark, tables).collect()}
    for row in read_table(spark, tables, "text_requests").collect():
        try:
            body = json.loads(row["body"]) if row["body"] is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            assert row["request_id"] not in got
            continue
        value = body.get("text")
        text = "" if value is None else (value if isinstance(value, str) else json.dumps(value))
        assert got[row["request_id"]]["cleaned"] == py_clean(text)
        assert got[row["request_id"]]["features"] == py_features(py_clean(text))


def test_threshold_labels(spark):
    df = spark.createDataFrame([([0.1, 0.4],), ([0.1],), ([],), (None,), ([0.2, None],), ([float("nan")],)],
                               "f array<double>")
    got = [r[0] for r in df.select(requests.threshold_label(F.col("f"))).collect()]
    assert got == ["positive", "negative", "negative", None, None, None]


@pytest.mark.parametrize("job", [requests.request_validation, requests.text_inference_batch,
                                 streams.stream_request_validation, streams.stream_text_inference])
def test_empty_tables_give_no_rows(spark, sf001, tmp_path, job):
    for name in ("predict_requests", "text_requests"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).isEmpty()


def test_number_literals_come_from_the_top_level(spark):
    # Made-up bodies with the same name at several depths and inside strings.
    bodies = {'{"meta":{"text":1.0},"text":1.00}': "1.00", '{"text": 1e5 , "b":[{"text":100000}]}': "1e5",
              '{"a":"{\\"text\\":7.0", "b":"[", "text":7.00}': "7.00", '{"b":{"text":2.50},"text":"x"}': "x",
              '{"b":{"text":2.50}}': None, '{"text":[1, 2]}': "[1,2]"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["text"] for r in df.select("body", json_member_text(F.col("body"), "text").alias("text")).collect()}
    assert got == bodies
