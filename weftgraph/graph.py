"""Property graphs held as DataFrames, and a snapshot store for them.

A ``Graph`` is one DataFrame per node label and one per edge type:

* node tables: ``name`` (the key within the label) and property columns;
* edge tables: ``src_label, src, dst_label, dst`` and property columns.

Identity of a node is (label, name): one name may live under several labels.
Edges are unique per (src_label, src, type, dst_label, dst) within a graph.

``GraphStore`` writes every snapshot to a new folder and records it in an
append-only manifest, so a reader never sees a half-written graph, a job can
read one snapshot while writing the next, and replacing a graph drops labels
and types that the new snapshot no longer has. A snapshot may build on an
earlier one: then only what is new is written, and the manifest lists the
folders of both.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weftgraph.session import new_run_id

NODE_KEY = "name"
# Table writes of one snapshot that run at the same time.
WRITE_JOBS = 8
EDGE_KEYS = ["src_label", "src", "type", "dst_label", "dst"]


@dataclass(frozen=True)
class Graph:
    """Node tables by label and edge tables by type.

    ``edge_source``, when set, is one DataFrame of all edges with a ``type``
    column, of which the edge tables are the per-type slices; a store then
    writes every edge table in one pass over it instead of one pass per type.
    """
    nodes: dict[str, DataFrame] = field(default_factory=dict)
    edges: dict[str, DataFrame] = field(default_factory=dict)
    edge_source: DataFrame | None = None

    def node_table(self, label: str) -> DataFrame | None:
        return self.nodes.get(label)

    def edge_table(self, etype: str) -> DataFrame | None:
        return self.edges.get(etype)

    @property
    def labels(self) -> list[str]:
        return sorted(self.nodes)

    @property
    def types(self) -> list[str]:
        return sorted(self.edges)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_nodes(g: Graph, label: str | None = None) -> DataFrame:
    """All nodes as ``(label, name)``, or those of one label."""
    labels = [label] if label is not None else g.labels
    frames = [g.nodes[lb].select(F.lit(lb).alias("label"), NODE_KEY)
              for lb in labels if lb in g.nodes]
    if not frames:
        raise KeyError(f"no node table for {label!r}")
    return _union_all(frames)


def scan_edges(g: Graph, types: list[str] | None = None, with_props: bool = True) -> DataFrame:
    """All edges with a literal ``type`` column, or those of the given types."""
    chosen = types if types is not None else g.types
    if g.edge_source is not None:
        present = [t for t in chosen if t in g.edges]
        if not present:
            raise KeyError(f"no edge tables among {chosen!r}")
        source = g.edge_source.where(F.col("type").isin(present))
        rest = [c for c in source.columns if c not in EDGE_KEYS] if with_props else []
        return source.select(*EDGE_KEYS, *rest)
    frames = []
    for etype in chosen:
        if etype not in g.edges:
            continue
        df = g.edges[etype]
        cols = df.columns if with_props else ["src_label", "src", "dst_label", "dst"]
        frames.append(df.select(*[c for c in cols if c != "type"]).withColumn("type", F.lit(etype)))
    if not frames:
        raise KeyError(f"no edge tables among {chosen!r}")
    out = _union_all(frames)
    rest = [c for c in out.columns if c not in EDGE_KEYS]
    return out.select(*EDGE_KEYS, *rest)


def edges_of_shape(g: Graph, etype: str, src_label: str | None = None,
                   dst_label: str | None = None) -> DataFrame:
    """One edge type, optionally narrowed to given endpoint labels."""
    df = g.edges[etype]
    if src_label is not None:
        df = df.where(F.col("src_label") == src_label)
    if dst_label is not None:
        df = df.where(F.col("dst_label") == dst_label)
    return df


def edges_since(before: Graph, after: Graph) -> DataFrame:
    """All edges of ``after`` with ``added``: whether ``before`` lacks them."""
    old = scan_edges(before, with_props=False).withColumn("_old", F.lit(True))
    return (scan_edges(after, with_props=False).join(old, EDGE_KEYS, "left")
            .select(*EDGE_KEYS, F.col("_old").isNull().alias("added")))


def endpoint_nodes(edges: DataFrame) -> DataFrame:
    """Distinct ``(label, name)`` endpoints of an edge DataFrame."""
    return (edges.select(F.col("src_label").alias("label"), F.col("src").alias(NODE_KEY))
            .unionByName(edges.select(F.col("dst_label").alias("label"), F.col("dst").alias(NODE_KEY)))
            .distinct())


def split_by_type(edges: DataFrame, types: list[str]) -> dict[str, DataFrame]:
    """Split an edge DataFrame with a ``type`` column into per-type tables."""
    return {t: edges.where(F.col("type") == t).drop("type") for t in types}


def keep_types(g: Graph, labels: set[str], types: set[str]) -> Graph:
    """``g`` narrowed to the given node labels and edge types."""
    source = g.edge_source
    if source is not None:
        source = source.where(F.col("type").isin(sorted(types)))
    return Graph({k: v for k, v in g.nodes.items() if k in labels},
                 {k: v for k, v in g.edges.items() if k in types}, source)


_MANIFEST = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("schemas", T.MapType(T.StringType(), T.StringType())),
    T.StructField("folders", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


class GraphStore:
    """Snapshots of named graphs under one root folder.

    Layout: ``<root>/<graph>/snapshots/<id>/nodes/<label>``,
    ``.../edges/type=<type>`` and ``<root>/<graph>/manifest`` (append-only).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _base(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, g: Graph, name: str, onto: str | None = None, replace: tuple[str, ...] = ()) -> str:
        """Store ``g`` as the new current snapshot of ``name``; return its id.

        With ``onto``, an earlier snapshot, ``g`` holds only what is new: its
        rows are added to the tables of that snapshot, which stay in their
        files, except that labels and edge types in ``replace`` get new tables. Writing back
        what ``read`` returns gathers such a graph in one set of files again.

        The node and edge tables are independent, so they are written as
        concurrent Spark jobs that share the cluster. The manifest row is
        appended only after every table is written, which is what makes the
        snapshot visible.
        """
        snap = new_run_id()
        base = f"{self._base(name)}/snapshots/{snap}"
        writes = [lambda df=df, path=f"{base}/nodes/{label}": df.write.mode("errorifexists").parquet(path)
                  for label, df in g.nodes.items()]
        if g.edge_source is None:
            writes += [lambda df=df, path=f"{base}/edges/type={etype}": df.write.mode("errorifexists").parquet(path)
                       for etype, df in g.edges.items()]
        elif g.edges:
            writes.append(lambda: self._write_edge_source(g, f"{base}/edges"))
        if writes:
            with ThreadPoolExecutor(max_workers=min(WRITE_JOBS, len(writes))) as pool:
                for done in [pool.submit(w) for w in writes]:
                    done.result()
        schemas = {f"nodes/{lb}": df.schema.json() for lb, df in g.nodes.items()}
        schemas.update({f"edges/{t}": df.schema.json() for t, df in g.edges.items()})
        folders = {f"nodes/{lb}": [f"{snap}/nodes/{lb}"] for lb in g.nodes}
        folders.update({f"edges/{t}": [f"{snap}/edges/type={t}"] for t in g.edges})
        if onto is not None:
            earlier = self._entry(name, onto)
            for part, stored in earlier["folders"].items():
                if part.split("/", 1)[1] not in replace:
                    folders[part] = stored + folders.get(part, [])
                    schemas[part] = earlier["schemas"][part]
        labels, types = ([part.split("/", 1)[1] for part in sorted(folders) if part.startswith(kind)]
                         for kind in ("nodes/", "edges/"))
        row = [(snap, datetime.now(timezone.utc), labels, types, schemas, folders)]
        (self.spark.createDataFrame(row, _MANIFEST).coalesce(1)
         .write.mode("append").parquet(f"{self._base(name)}/manifest"))
        return snap

    def _write_edge_source(self, g: Graph, path: str) -> None:
        """All edge tables in one job partitioned by type; types without rows
        get an empty table, so every type in the manifest has a folder."""
        source = g.edge_source.where(F.col("type").isin(sorted(g.edges)))
        source.write.mode("errorifexists").partitionBy("type").parquet(path)
        files = self.spark.read.schema(source.schema).parquet(path).inputFiles()
        written = {f.split("/type=", 1)[1].split("/", 1)[0] for f in files if "/type=" in f}
        for etype, df in g.edges.items():
            if etype not in written:
                self.spark.createDataFrame([], df.schema).write.parquet(f"{path}/type={etype}")

    def snapshots(self, name: str) -> DataFrame:
        return self.spark.read.schema(_MANIFEST).parquet(f"{self._base(name)}/manifest")

    def _entry(self, name: str, snapshot: str | None):
        manifest = self.snapshots(name)
        if snapshot is None:
            rows = manifest.orderBy(F.col("created_at").desc(), F.col("snapshot").desc()).limit(1).collect()
            if not rows:
                raise FileNotFoundError(f"no stored graph named {name!r}")
        else:
            rows = manifest.where(F.col("snapshot") == snapshot).limit(1).collect()
            if not rows:
                raise FileNotFoundError(f"no snapshot {snapshot!r} of {name!r}")
        return rows[0]

    def current(self, name: str) -> str:
        return self._entry(name, None)["snapshot"]

    def read(self, name: str, snapshot: str | None = None) -> Graph:
        """Load a snapshot (the current one by default), with the table
        schemas recorded at write time, so no file footers are read."""
        entry = self._entry(name, snapshot)
        base = f"{self._base(name)}/snapshots"

        def load(part: str) -> DataFrame:
            schema = T.StructType.fromJson(json.loads(entry["schemas"][part]))
            return self.spark.read.schema(schema).parquet(*[f"{base}/{f}" for f in entry["folders"][part]])

        return Graph({lb: load(f"nodes/{lb}") for lb in entry["labels"]},
                     {t: load(f"edges/{t}") for t in entry["types"]})
