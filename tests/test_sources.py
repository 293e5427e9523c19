"""File readers on built files: CSV with bare CR line ends, quoted commas,
doubled quotes and empty fields; JSON arrays with missing keys."""

import json
import os
import tempfile

from pyspark.sql import types as T

from weftgraph.sources.files import read_csv_table, read_json_array, read_json_lines, read_numbered_json_lines

TEXT = T.StructType([T.StructField(n, T.StringType()) for n in ["name", "year", "note", "size"]])


def write(name, text, newline=""):
    folder = tempfile.mkdtemp(prefix="sources-test-")
    path = os.path.join(folder, name)
    with open(path, "w", newline=newline) as fh:
        fh.write(text)
    return path


def test_csv_quirks_and_lenient_casts(spark):
    lines = ["name,year,note,size",
             'Battle at the Ford,299,"Crossed at night, in rain",100',
             'Siege,300,"He said ""yield"" twice",',
             'Raid,three hundred,,1.9',
             ',301,plain,abc']
    path = write("reports.csv", "\r".join(lines) + "\r")
    df = read_csv_table(spark, path, TEXT, casts={"year": T.LongType(), "size": T.LongType()})
    got = sorted(df.collect(), key=lambda r: (r["name"] is None, r["name"] or ""))
    assert [r["name"] for r in got] == ["Battle at the Ford", "Raid", "Siege", None]
    by = {r["name"]: r for r in got}
    assert by["Battle at the Ford"]["note"] == "Crossed at night, in rain"
    assert by["Siege"]["note"] == 'He said "yield" twice'
    assert by["Siege"]["size"] is None
    assert by["Raid"]["year"] is None and by["Raid"]["note"] is None
    assert by["Battle at the Ford"]["year"] == 299 and by["Battle at the Ford"]["size"] == 100
    assert by[None]["size"] is None and by[None]["year"] == 301


SCHEMA = T.StructType([T.StructField("service", T.StringType()), T.StructField("code", T.LongType())])


def test_json_array_keeps_file_order_and_missing_keys(spark):
    records = [{"service": "b-service", "code": 2}, {"service": "a-service"}, {"code": 7},
               {"service": "c-service", "code": 1, "extra": True}]
    path = write("records.json", json.dumps(records, indent=2))
    got = read_json_array(spark, path, SCHEMA).orderBy("seq").collect()
    assert [(r["seq"], r["service"], r["code"]) for r in got] == [
        (0, "b-service", 2), (1, "a-service", None), (2, None, 7), (3, "c-service", 1)]


def test_json_lines_reads_records(spark):
    path = write("records.jsonl", "\n".join(json.dumps(r) for r in [{"service": "x", "code": 1}, {"service": "y"}]))
    got = sorted(read_json_lines(spark, path, SCHEMA).collect())
    assert [(r["service"], r["code"]) for r in got] == [("x", 1), ("y", None)]


def test_numbered_json_lines_follow_file_names_across_splits(spark, tmp_path):
    for name, start in (("b", 300), ("a", 0), ("c", 700)):
        end = {"a": 300, "b": 700, "c": 1000}[name]
        (tmp_path / f"{name}.json").write_text("".join(f'{{"value": {i}}}\n' for i in range(start, end)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_numbered_json_lines(spark, str(tmp_path), T.StructType([T.StructField("value", T.LongType())]))
        assert sorted(map(tuple, got.collect())) == [(i, i + 1) for i in range(1000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_numbered_json_lines_are_read_once_by_each_use(spark, tmp_path):
    # An empty file and a blank line hold no record; a record without fields has a place.
    for name, text in (("a", '{"value": 5}\n\n{}\n'), ("b", ""), ("c", '{"value": 5}\n')):
        (tmp_path / f"{name}.json").write_text(text)
    got = read_numbered_json_lines(spark, str(tmp_path), T.StructType([T.StructField("value", T.LongType())]))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [(5, 1), (None, 2), (5, 3)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2 and "Aggregate" not in plan  # the records and the counted splits
