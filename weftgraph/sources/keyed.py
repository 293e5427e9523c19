"""A stored table with one current row per key, which batches update in part."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weftgraph.operators.ordered import latest_per_key
from weftgraph.session import file_names, new_run_id


class KeyedTable:
    """One row per key, that with the highest ``order``.

    Rows lie in buckets by a hash of their key. An update writes new files for
    the buckets it touches and then a new version, which lists the folder of
    every bucket; readers see a version in full or not at all. So a small update
    writes a small share of the table, and a read opens at most one folder a
    bucket, however many updates came before. Rows with an ``order`` that the
    table has already passed change nothing, so an update may be repeated. There
    is one writer at a time. Files of earlier versions stay.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: str, schema: T.StructType,
                 buckets: int = 256):
        self.spark, self.root, self.keys, self.order = spark, root.rstrip("/"), keys, order
        self.schema, self.buckets = schema, buckets

    def _version(self) -> tuple[int, dict[str, str]]:
        """The next free version number, and the folder of each bucket now."""
        numbers = sorted(file_names(self.spark, f"{self.root}/versions"), reverse=True)
        for number in numbers:  # a write that broke off has left a folder without a line
            line = self.spark.read.text(f"{self.root}/versions/{number}").first()
            if line:
                return int(numbers[0]) + 1, json.loads(line["value"])
        return int(numbers[0]) + 1 if numbers else 0, {}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(list(self._version()[1].values()))

    def upsert(self, rows: DataFrame) -> int:
        """Merge ``rows``; returns the number of buckets written."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).alias("bucket")
        touched = [str(r["bucket"]) for r in rows.select(bucket).distinct().collect()]
        if not touched:
            return 0
        number, folders = self._version()
        known = self._rows([folders[b] for b in touched if b in folders])
        fields = [c for c in self.schema.names if c not in self.keys]
        merged = latest_per_key(known.unionByName(rows.select(self.schema.names)), self.keys, self.order, fields)
        run = new_run_id()
        merged.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/{run}")
        folders |= {b: f"{run}/bucket={b}" for b in touched}
        line = self.spark.createDataFrame([(json.dumps(folders),)], "value string")
        line.coalesce(1).write.text(f"{self.root}/versions/{number:012d}")
        return len(touched)
