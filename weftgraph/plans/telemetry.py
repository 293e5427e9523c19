"""Service telemetry graph: task events, error logs and the dependency map.

Graph shape::

    Service -RUNS_ON-> Cluster          Service -HAS_TASK-> Task
    Service -COMMUNICATES_WITH-> Service (observed calls)
    Service -DEPENDS_ON-> Service       (declared dependencies)
    Service -PRODUCED_ERROR-> Error     Error -CAUSED-> Error (next in trace)

Service nodes carry health metrics; Task nodes their latest state; Error
nodes are named by their arrival number ``seq``. Rows that share a ``seq``
are redeliveries of one record and count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftgraph.graph import Graph, GraphStore, scan_edges
from weftgraph.operators.ordered import latest_per_key, link_next, ordered_values
from weftgraph.operators.traverse import reverse_reach
from weftgraph.operators.waves import cycles, layers
from weftgraph.session import checkpoint_dir, work_dir
from weftgraph.sources.files import read_json_lines, read_numbered_json_lines
from weftgraph.sources.tables import ERROR_LOGS, SERVICE_DEPS, TASK_EVENTS, read_table

DEFAULT_CLUSTER = "prod-cluster"
TASK_STATE_COLS = ["service", "event", "ts", "reason", "exit_code"]


# ---------------------------------------------------------------- building blocks

def service_names(events: DataFrame, deps: DataFrame) -> DataFrame:
    """Every non-null service name the inputs mention, once: ``(name)``."""
    names = (events.select(F.col("service").alias("name"))
             .unionByName(events.select(F.explode("dependencies").alias("name")))
             .unionByName(deps.select(F.col("service").alias("name")))
             .unionByName(deps.select(F.explode("depends_on").alias("name"))))
    return names.where(F.col("name").isNotNull()).distinct()


def adjacency_edges(df: DataFrame, src: str, targets: str) -> DataFrame:
    """One ``(src, dst)`` edge per distinct non-null element of a list column.

    A null or empty list gives no edge; self edges are kept.
    """
    return (df.select(F.col(src).alias("src"), F.explode(targets).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .distinct())


def depends_on_edges(deps: DataFrame) -> DataFrame:
    """Declared DEPENDS_ON edges ``(src, dst)``, duplicates collapsed."""
    return adjacency_edges(deps, "service", "depends_on")


def numbered_task_state(events: DataFrame) -> DataFrame:
    """Last reported state of every task, with the ``seq`` that reported it.

    A null reason becomes the empty string and a null exit code 0.
    """
    latest = latest_per_key(events, ["task_id"], "seq", TASK_STATE_COLS)
    return latest.select(
        "task_id", "service", "event", "ts",
        F.coalesce("reason", F.lit("")).alias("reason"),
        F.coalesce("exit_code", F.lit(0).cast("bigint")).alias("exit_code"),
        "seq",
    )


def latest_task_state(events: DataFrame) -> DataFrame:
    """Last reported state of every task by arrival order ``seq``."""
    return numbered_task_state(events).drop("seq")


def task_edges(events: DataFrame) -> DataFrame:
    """HAS_TASK edges ``(src=service, dst=task_id)``."""
    return events.select(F.col("service").alias("src"), F.col("task_id").alias("dst")).distinct()


def placement_edges(events: DataFrame, default_cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """RUNS_ON edges ``(src=service, dst=cluster)``, a missing cluster defaulted."""
    return (events.select(F.col("service").alias("src"),
                          F.coalesce("cluster", F.lit(default_cluster)).alias("dst"))
            .distinct())


def error_links(errors: DataFrame, services: DataFrame) -> DataFrame:
    """PRODUCED_ERROR edges for errors whose service is a known Service node."""
    known = errors.join(services.select(F.col("name").alias("service")), "service", "left_semi")
    return known.select(F.col("service").alias("src"), F.col("seq").cast("string").alias("dst")).distinct()


def unlinked_errors(errors: DataFrame, services: DataFrame) -> DataFrame:
    """Errors whose service is not a Service node: ``(seq, service, trace_id)``."""
    orphans = errors.join(services.select(F.col("name").alias("service")), "service", "left_anti")
    return latest_per_key(orphans, ["seq"], "seq", ["service", "trace_id"]).select("seq", "service", "trace_id")


def trace_chain(errors: DataFrame) -> DataFrame:
    """Consecutive errors of each trace by ``seq``: the CAUSED links.

    Returns ``(trace_id, from_seq, from_service, to_seq, to_service)``.
    """
    linked = link_next(errors.where(F.col("trace_id").isNotNull()), ["trace_id"], "seq", ["service"])
    return (linked.where(F.col("next").isNotNull())
            .select("trace_id", F.col("seq").alias("from_seq"), F.col("service").alias("from_service"),
                    F.col("next.seq").alias("to_seq"), F.col("next.service").alias("to_service")))


def event_time_chain(errors: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Consecutive errors of each trace in event time, ``(ts, seq)`` order;
    a gap of more than ``gap_minutes`` closes the chain (no link). This is
    the batch form of the streaming trace chain."""
    timed = (errors.where(F.col("trace_id").isNotNull())
             .withColumn("ts_us", F.unix_micros("ts")))
    linked = link_next(timed, ["trace_id"], ["ts_us", "seq"], ["service"],
                       slice_width=gap_minutes * 60 * 1_000_000)
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    return (linked.where(F.col("next").isNotNull() & (F.col("next.ts_us") - F.col("ts_us") <= gap))
            .select("trace_id", F.col("seq").alias("from_seq"), F.col("service").alias("from_service"),
                    F.col("next.seq").alias("to_seq"), F.col("next.service").alias("to_service")))


def trace_cascades(errors: DataFrame) -> DataFrame:
    """Per trace: distinct errors, links between them and services in order."""
    traced = errors.where(F.col("trace_id").isNotNull())
    counts = traced.groupBy("trace_id").agg(F.count_distinct("seq").alias("errors"))
    order = ordered_values(traced, ["trace_id"], "seq", "service")
    return (counts.join(order, "trace_id")
            .select("trace_id", "errors", (F.col("errors") - 1).alias("cascade_edges"), "services"))


def service_metrics(services: DataFrame, produced: DataFrame, has_task: DataFrame,
                    task_state: DataFrame) -> DataFrame:
    """Per Service node: errors, restarts and uptime share, from distinct edges.

    Errors and tasks are aggregated separately and then joined to the
    services, so neither count multiplies the other.
    """
    errs = produced.groupBy(F.col("src").alias("name")).agg(F.count("*").alias("error_count"))
    tasks = (has_task.join(task_state.select(F.col("task_id").alias("dst"), "event"), "dst")
             .groupBy(F.col("src").alias("name"))
             .agg(F.count("*").alias("tasks"),
                  F.sum(F.when(F.col("event") == "STOPPED", 1).otherwise(0)).alias("stopped"),
                  F.sum(F.when(F.col("event") == "RUNNING", 1).otherwise(0)).alias("running")))
    return (services.join(errs, "name", "left").join(tasks, "name", "left")
            .select(F.col("name").alias("service"),
                    F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"),
                    F.coalesce("stopped", F.lit(0)).cast("bigint").alias("restart_count"),
                    F.when(F.col("tasks") > 0, F.col("running") / F.col("tasks"))
                    .otherwise(F.lit(0.0)).alias("avg_uptime")))


def health_summary(metrics: DataFrame) -> DataFrame:
    """One row: service count, total errors, total restarts, mean uptime."""
    return metrics.agg(
        F.count("*").alias("services"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("bigint").alias("total_errors"),
        F.coalesce(F.sum("restart_count"), F.lit(0)).cast("bigint").alias("total_restarts"),
        F.avg("avg_uptime").alias("avg_uptime"))


def blast_radius(depends_on: DataFrame, max_hops: int = 3, roots: DataFrame | None = None) -> DataFrame:
    """Services that fail with each root: those reaching it over 1..max_hops
    DEPENDS_ON edges, with the least hop count: ``(root, service, hops)``."""
    reach = reverse_reach(depends_on, max_hops=max_hops, roots=roots)
    return reach.select("root", F.col("node").alias("service"), F.col("hops").cast("int"))


def restart_order(services: DataFrame, depends_on: DataFrame) -> DataFrame:
    """When to bring back each service after an outage: ``(service, wave, cycle)``.

    A service waits for the waves of everything it depends on. Services that
    depend on each other, directly or not, share a wave and are marked with the
    smallest of their names in ``cycle``.
    """
    checkpoint_dir(services.sparkSession)
    circular = cycles(depends_on)
    grouped = (services.select(F.col("name").alias("service"))
               .join(circular.withColumnRenamed("node", "service"), "service", "left")
               .withColumn("node", F.coalesce("cycle", "service")).checkpoint())
    member = grouped.select("service", "node")
    between = (depends_on.join(member.toDF("src", "from"), "src").join(member.toDF("dst", "to"), "dst")
               .where(F.col("from") != F.col("to")).select(F.col("from").alias("src"), F.col("to").alias("dst")).distinct())
    return (grouped.join(layers(grouped.select("node").distinct(), between), "node")
            .select("service", F.col("layer").alias("wave"), "cycle"))


def cascades_after_stops(stops: DataFrame, errors: DataFrame, depends_on: DataFrame,
                         minutes: int = 30) -> DataFrame:
    """What went wrong after each stop ``(seq, service, ts)``: the errors, within
    ``minutes``, of the service and of those that fail with it.

    Returns ``(seq, service, ts, errors, services)``, the services in the order of
    their first error; stops without errors are kept. A stop is fit by few errors
    but may bring down most services, so each error is told to the few services
    that bring its own down, and meets their stops in spans of time as long as the
    window. All errors that a stop can have are in its own span: each is entered
    in two, with the time of the error before it, which says whether it is the
    first of its service after the stop.
    """
    width = minutes * 60
    span = F.floor(F.unix_timestamp("ts") / width)
    reach = blast_radius(depends_on).select(F.col("root").alias("service"), F.col("service").alias("hit"))
    failing = (stops.select("service").distinct().join(reach, "service", "left")
               .select("service", F.explode(F.array_distinct(F.array("service", F.coalesce("hit", "service")))).alias("hit"))
               .distinct())
    logged = errors.select(F.col("service").alias("hit"), F.col("ts").alias("at"), F.col("seq").alias("error"),
                           F.explode(F.array(span - 1, span)).alias("span"))
    before = F.lag("at").over(Window.partitionBy("hit", "span").orderBy("at", "error"))
    told = logged.withColumn("before", before).join(failing, "hit").withColumnRenamed("service", "cause")
    follows = ((F.col("service") == F.col("cause")) & (F.col("since") == F.col("span")) & (F.col("at") >= F.col("ts"))
               & (F.col("at") <= F.col("ts") + F.expr(f"INTERVAL {minutes} MINUTES")))
    first = F.when(F.col("before").isNull() | (F.col("before") < F.col("ts")), F.struct("at", "error", "hit"))
    # With the keys of the join among those of the groups, no list is shuffled.
    return (stops.select("seq", "service", "ts", span.alias("since")).join(told, follows, "left")
            .groupBy("service", "since", "seq", "ts")
            .agg(F.count("error").alias("errors"),
                 F.sort_array(F.collect_list(F.when(F.col("error").isNotNull(), first)))["hit"].alias("services"))
            .select("seq", "service", "ts", "errors", "services"))


def top_by_count(df: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """First ``k`` rows by ``count`` descending, then ``key`` ascending."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)


# ---------------------------------------------------------------- the whole graph

def _edge(df: DataFrame, src_label: str, dst_label: str) -> DataFrame:
    return df.select(F.lit(src_label).alias("src_label"), "src", F.lit(dst_label).alias("dst_label"), "dst")


def error_nodes(errors: DataFrame) -> DataFrame:
    """One Error node per ``seq``, named by it."""
    latest = latest_per_key(errors, ["seq"], "seq", ["ts", "service", "level", "message", "trace_id"])
    return latest.select(F.col("seq").cast("string").alias("name"), "seq", "ts", "service", "level", "message",
                         "trace_id")


def caused_edges(errors: DataFrame) -> DataFrame:
    """CAUSED edges ``(src, dst)`` between consecutive errors of each trace."""
    return trace_chain(errors).select(F.col("from_seq").cast("string").alias("src"),
                                      F.col("to_seq").cast("string").alias("dst"))


class TelemetryInputs:
    """The three inputs of one telemetry build, read with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.events = read_table(spark, tables_dir, "task_events")
        self.errors = read_table(spark, tables_dir, "error_logs")
        self.deps = read_table(spark, tables_dir, "service_deps")

    def services(self) -> DataFrame:
        return service_names(self.events, self.deps)

    def depends_on(self) -> DataFrame:
        return depends_on_edges(self.deps)


def build_telemetry_graph(events: DataFrame, errors: DataFrame, deps: DataFrame,
                          materialize: bool = False) -> Graph:
    """The whole telemetry graph with metrics on Service nodes.

    With ``materialize`` the shared intermediates (services, task states,
    task and error links) are checkpointed once, so writing the node and
    edge tables does not rescan the event logs for each table.
    """
    def keep(df: DataFrame) -> DataFrame:
        if not materialize:
            return df
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    services = keep(service_names(events, deps))
    state = keep(numbered_task_state(events))
    has_task = keep(task_edges(events))
    produced = keep(error_links(errors, services))
    metrics = service_metrics(services, produced, has_task, state)
    nodes = {
        "Service": metrics.withColumnRenamed("service", "name"),
        "Cluster": placement_edges(events).select(F.col("dst").alias("name")).distinct(),
        "Task": state.withColumnRenamed("task_id", "name"),
        "Error": error_nodes(errors),
    }
    edges = {
        "RUNS_ON": _edge(placement_edges(events), "Service", "Cluster"),
        "HAS_TASK": _edge(has_task, "Service", "Task"),
        "COMMUNICATES_WITH": _edge(adjacency_edges(events, "service", "dependencies"), "Service", "Service"),
        "DEPENDS_ON": _edge(depends_on_edges(deps), "Service", "Service"),
        "PRODUCED_ERROR": _edge(produced, "Service", "Error"),
        "CAUSED": _edge(caused_edges(errors), "Error", "Error"),
    }
    return Graph(nodes, edges)


def question_graph(events: DataFrame, errors: DataFrame, deps: DataFrame) -> Graph:
    """The part of the telemetry graph that operations questions read. Errors
    stay as logged, so only those of the traces asked for are shuffled."""
    services = service_names(events, deps)
    metrics = service_metrics(services, error_links(errors, services), task_edges(events), latest_task_state(events))
    return Graph({"Service": metrics.withColumnRenamed("service", "name"), "Error": errors},
                 {"DEPENDS_ON": _edge(depends_on_edges(deps), "Service", "Service")})


# ---------------------------------------------------------------- loading from files

def load_telemetry_files(store: GraphStore, events_path: str, errors_path: str, deps_path: str,
                         name: str = "telemetry") -> DataFrame:
    """Build and store the telemetry graph from JSON Lines files.

    The records carry no arrival number, so their place over the files stands
    for it. Returns the task events in that form: ``position`` and the fields,
    with missing cluster, reason, exit code and dependencies filled in.
    """
    events = read_numbered_json_lines(store.spark, events_path, TASK_EVENTS)
    errors = read_numbered_json_lines(store.spark, errors_path, ERROR_LOGS)
    store_telemetry_graph(store, events, errors, read_json_lines(store.spark, deps_path, SERVICE_DEPS), name)
    return events.select(
        F.col("seq").alias("position"), "ts", "service", "task_id", "event",
        F.coalesce("cluster", F.lit(DEFAULT_CLUSTER)).alias("cluster"), "cpu", "memory",
        F.coalesce("dependencies", F.array().cast("array<string>")).alias("dependencies"),
        F.coalesce("reason", F.lit("")).alias("reason"),
        F.coalesce("exit_code", F.lit(0).cast("bigint")).alias("exit_code"))


# ---------------------------------------------------------------- incremental merge

def merge_arrivals(store: GraphStore, events: DataFrame, errors: DataFrame, name: str = "telemetry") -> str:
    """Add newly arrived task events and errors to the stored graph ``name``;
    return the id of the new snapshot.

    The graph alone says what came before: tasks move to the state with the
    highest ``seq``, a trace goes on from its last stored error, and a stored
    error whose service only now becomes known is linked to it. Edges, errors
    and clusters are added to the stored ones; Service and Task tables, whose
    rows change, are written anew. Records that the graph already holds change
    nothing, so a batch may be merged again. An error that arrives after later
    ones of its trace is put in its place; only then are CAUSED edges written anew.
    """
    checkpoint_dir(store.spark)
    current = store.current(name)
    g = store.read(name, current)
    known = g.nodes["Service"].select("name")
    nothing_declared = store.spark.createDataFrame([], SERVICE_DEPS)
    arrived = service_names(events, nothing_declared).join(known, "name", "left_anti").checkpoint()
    services = known.unionByName(arrived)

    states = g.nodes["Task"].unionByName(numbered_task_state(events).withColumnRenamed("task_id", "name"))
    tasks = latest_per_key(states, ["name"], "seq", TASK_STATE_COLS).checkpoint()

    stored_errors = g.nodes["Error"]
    new_errors = error_nodes(errors).join(stored_errors.select("name"), "name", "left_anti").checkpoint()
    last_stored = latest_per_key(stored_errors.join(new_errors.select("trace_id"), "trace_id", "left_semi"),
                                 ["trace_id"], "seq", ["service"])
    late = (new_errors.join(last_stored.select("trace_id", F.col("seq").alias("last")), "trace_id")
            .where(F.col("seq") < F.col("last")).select("trace_id").distinct().checkpoint())
    arriving = last_stored.unionByName(new_errors.select("trace_id", "seq", "service"))
    chains = arriving.join(late, "trace_id", "left_anti")

    reported = {"RUNS_ON": _edge(placement_edges(events), "Service", "Cluster"),
                "HAS_TASK": _edge(task_edges(events), "Service", "Task"),
                "COMMUNICATES_WITH": _edge(adjacency_edges(events, "service", "dependencies"), "Service", "Service")}
    edges = {t: df.join(g.edges[t], df.columns, "left_anti").checkpoint() for t, df in reported.items()}
    produced = error_links(new_errors, services).unionByName(error_links(stored_errors, arrived))
    edges["PRODUCED_ERROR"] = _edge(produced, "Service", "Error").checkpoint()
    caused, replace = caused_edges(chains), ("Service", "Task")
    if not late.isEmpty():
        relinked = stored_errors.join(late, "trace_id", "left_semi").checkpoint()
        kept = g.edges["CAUSED"].join(relinked.select(F.col("name").alias("src")), "src", "left_anti")
        whole = relinked.unionByName(new_errors.join(late, "trace_id", "left_semi").select(relinked.columns))
        caused = caused.unionByName(kept.select("src", "dst")).unionByName(caused_edges(whole.checkpoint()))
        replace += ("CAUSED",)
    edges["CAUSED"] = _edge(caused, "Error", "Error")

    metrics = service_metrics(services, g.edges["PRODUCED_ERROR"].unionByName(edges["PRODUCED_ERROR"]),
                              g.edges["HAS_TASK"].unionByName(edges["HAS_TASK"]),
                              tasks.withColumnRenamed("name", "task_id"))
    clusters = edges["RUNS_ON"].select(F.col("dst").alias("name")).distinct()
    nodes = {"Service": metrics.withColumnRenamed("service", "name"), "Task": tasks, "Error": new_errors,
             "Cluster": clusters.join(g.nodes["Cluster"], "name", "left_anti")}
    return store.write(Graph(nodes, edges), name, onto=current, replace=replace)


# ---------------------------------------------------------------- jobs over a tables folder

def telemetry_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the telemetry graph; return its stored edges.

    The new snapshot replaces the previous one. Rows read per input are
    recorded in the run log ``telemetry_runs`` beside the graph.
    """
    inputs = TelemetryInputs(spark, tables_dir)
    store = GraphStore(spark, work_dir(spark) + "/graphs")
    snap = store_telemetry_graph(store, inputs.events, inputs.errors, inputs.deps)
    return scan_edges(store.read("telemetry", snap), with_props=False)


def store_telemetry_graph(store: GraphStore, events: DataFrame, errors: DataFrame, deps: DataFrame,
                          name: str = "telemetry") -> str:
    """Build and store the graph and log the rows read from each input in
    ``<name>_runs`` beside it; return the id of the snapshot."""
    snap = store.write(build_telemetry_graph(events, errors, deps, materialize=True), name)
    counts = (events.select(F.lit("task_events").alias("input"))
              .unionByName(errors.select(F.lit("error_logs").alias("input")))
              .unionByName(deps.select(F.lit("service_deps").alias("input")))
              .groupBy("input").agg(F.count("*").alias("rows")))
    counts.withColumn("snapshot", F.lit(snap)).coalesce(1).write.mode("append").parquet(f"{store.root}/{name}_runs")
    return snap


def latest_task_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last reported state of every task."""
    return latest_task_state(read_table(spark, tables_dir, "task_events"))


def service_blast_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every service, the services reaching it over 1..3 dependencies."""
    return blast_radius(TelemetryInputs(spark, tables_dir).depends_on())


def _metrics(inputs: TelemetryInputs) -> DataFrame:
    services = inputs.services()
    return service_metrics(services, error_links(inputs.errors, services),
                           task_edges(inputs.events), latest_task_state(inputs.events))


def service_health_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: distinct errors, restarts and share of tasks running."""
    return _metrics(TelemetryInputs(spark, tables_dir))


def telemetry_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health snapshot over all services."""
    return health_summary(_metrics(TelemetryInputs(spark, tables_dir)))


def most_critical_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service with the most direct dependents."""
    edges = TelemetryInputs(spark, tables_dir).depends_on()
    counts = edges.groupBy(F.col("dst").alias("service")).agg(F.count("*").alias("dependents"))
    return top_by_count(counts, "service", "dependents", 1)


def most_dependencies_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service declaring the most direct dependencies."""
    edges = TelemetryInputs(spark, tables_dir).depends_on()
    counts = edges.groupBy(F.col("src").alias("service")).agg(F.count("*").alias("dependencies"))
    return top_by_count(counts, "service", "dependencies", 1)


def top_error_services(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` services with the most errors, ranked."""
    top = top_by_count(_metrics(TelemetryInputs(spark, tables_dir)), "service", "error_count", k)
    # The window runs over at most k rows, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("error_count").desc(), "service")))
    return ranked.select(F.col("rank").cast("int"), "service", F.col("error_count").alias("errors"))


def error_trace_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each error linked to the next error of its trace."""
    return trace_chain(read_table(spark, tables_dir, "error_logs"))


def trace_error_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace, the services its errors passed through in order."""
    return trace_cascades(read_table(spark, tables_dir, "error_logs"))


def unlinked_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of services unknown to the graph."""
    inputs = TelemetryInputs(spark, tables_dir)
    return unlinked_errors(inputs.errors, inputs.services())


def service_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service with its tasks and their state; task-less services kept."""
    inputs = TelemetryInputs(spark, tables_dir)
    tasks = (task_edges(inputs.events)
             .join(latest_task_state(inputs.events).select(F.col("task_id").alias("dst"), "event"), "dst")
             .select(F.col("src").alias("service"), F.col("dst").alias("task_id"), "event"))
    services = inputs.services().select(F.col("name").alias("service"))
    return services.join(tasks, "service", "left")


def direct_dependents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every depended-on service, the sorted services depending on it."""
    edges = TelemetryInputs(spark, tables_dir).depends_on()
    return edges.groupBy(F.col("dst").alias("service")).agg(
        F.sort_array(F.collect_list("src")).alias("dependents"))


def service_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: services its failure reaches in 3 hops and their errors."""
    inputs = TelemetryInputs(spark, tables_dir)
    metrics = _metrics(inputs)
    reach = blast_radius(inputs.depends_on())
    impact = (reach.join(metrics.select("service", "error_count"), "service")
              .groupBy(F.col("root").alias("service"))
              .agg(F.count("*").alias("impacted"), F.sum("error_count").alias("impacted_errors")))
    return (metrics.join(impact, "service", "left")
            .select("service",
                    F.coalesce("impacted", F.lit(0)).cast("bigint").alias("impacted"),
                    F.coalesce("impacted_errors", F.lit(0)).cast("bigint").alias("impacted_errors"),
                    F.col("error_count").alias("own_errors")))


def service_restart_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to bring services back after an outage."""
    inputs = TelemetryInputs(spark, tables_dir)
    return restart_order(inputs.services(), inputs.depends_on())


def oom_error_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The errors that followed each stop for lack of memory (exit code 137)."""
    inputs = TelemetryInputs(spark, tables_dir)
    stops = inputs.events.where("event = 'STOPPED' AND exit_code = 137").select("seq", "service", "ts").dropDuplicates(["seq"])
    return cascades_after_stops(stops, inputs.errors.dropDuplicates(["seq"]), inputs.depends_on())


def dependency_undirected_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dependency edge in both orientations; a self edge once."""
    edges = TelemetryInputs(spark, tables_dir).depends_on()
    forward = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.lit("forward").alias("orientation"))
    backward = (edges.where(F.col("src") != F.col("dst"))
                .select(F.col("dst").alias("a"), F.col("src").alias("b"), F.lit("backward").alias("orientation")))
    return forward.unionByName(backward)


def event_time_error_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each error linked to the next error of its trace in event time,
    unless more than 30 minutes pass between them: the batch form of the
    streaming trace chain, for backfills and for checking the stream."""
    return event_time_chain(read_table(spark, tables_dir, "error_logs"))


def undeclared_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls seen in task events that the declared dependency map lacks.

    Returns ``(service, callee, reporting_tasks)``: each observed
    COMMUNICATES_WITH pair that is not a DEPENDS_ON edge, with the number of
    distinct tasks that reported it. Blast radius follows only declared
    edges, so these are the failures it cannot foresee.
    """
    inputs = TelemetryInputs(spark, tables_dir)
    observed = (inputs.events.select("service", "task_id", F.explode("dependencies").alias("callee"))
                .where(F.col("service").isNotNull() & F.col("callee").isNotNull()))
    declared = inputs.depends_on().select(F.col("src").alias("service"), F.col("dst").alias("callee"))
    return (observed.join(declared, ["service", "callee"], "left_anti")
            .groupBy("service", "callee").agg(F.count_distinct("task_id").alias("reporting_tasks")))


def observed_blast_radius(spark: SparkSession, tables_dir: str, max_hops: int = 3) -> DataFrame:
    """For each of the five services with the most errors, the services that
    reach it over 1..max_hops observed call edges (COMMUNICATES_WITH, from the
    dependency lists of task events), with the least hop count: what the
    traffic says suffers from it, as opposed to what the declared map says.
    Traffic connects nearly all services within three hops, so the result is
    kept to the services where it matters and grows with their number only."""
    roots = top_error_services(spark, tables_dir).select(F.col("service").alias("root"))
    calls = adjacency_edges(TelemetryInputs(spark, tables_dir).events, "service", "dependencies")
    return blast_radius(calls, roots=roots, max_hops=max_hops)


def stale_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared dependency edges that no task event reports as a call:
    ``(service, depends_on)``. These are candidates for removal from the map,
    or calls the event source fails to report."""
    inputs = TelemetryInputs(spark, tables_dir)
    calls = adjacency_edges(inputs.events, "service", "dependencies")
    return (inputs.depends_on().join(calls, ["src", "dst"], "left_anti")
            .select(F.col("src").alias("service"), F.col("dst").alias("depends_on")))


def error_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an error in one service is followed by one in another.

    Returns ``(from_service, to_service, links, traces, hops)``: consecutive
    errors of one trace, the traces they come from, and the length (1 to 3) of
    the declared dependency path that explains them, null when none does.
    """
    inputs = TelemetryInputs(spark, tables_dir)
    pairs = (trace_chain(inputs.errors).groupBy("from_service", "to_service")
             .agg(F.count("*").alias("links"), F.count_distinct("trace_id").alias("traces")))
    declared = blast_radius(inputs.depends_on()).select(
        F.col("root").alias("from_service"), F.col("service").alias("to_service"), "hops")
    return pairs.join(declared, ["from_service", "to_service"], "left").select(
        "from_service", "to_service", "links", "traces", "hops")


def health_trend(events: DataFrame, errors: DataFrame, services: DataFrame) -> DataFrame:
    """Service metrics as they stood at the end of every day with data.

    A task only adds a row on days on which its state changes; the rows are
    differences, and running sums per service turn them into daily values.
    """
    day = F.to_date("ts").alias("day")
    days = [r["day"] for r in events.select(day).unionByName(errors.select(day)).distinct().collect()]  # calendar days

    # A task's state on a day is that of its highest seq so far, whichever service reported it.
    so_far = Window.partitionBy("task_id").orderBy("day")
    states = (events.groupBy("task_id", day).agg(F.max(F.struct("seq", "event")).alias("last"))
              .select("task_id", "day", F.max("last").over(so_far)["event"].alias("event")))
    member = events.groupBy("service", "task_id").agg(F.min(F.to_date("ts")).alias("since"))
    known = (member.join(states, "task_id")
             .groupBy("service", "task_id", F.greatest("day", "since").alias("day"))
             .agg(F.max_by("event", "day").alias("event")))
    before = F.lag("event").over(Window.partitionBy("service", "task_id").orderBy("day"))
    first = F.row_number().over(Window.partitionBy("service", "task_id").orderBy("day")) == 1

    def change(state: str) -> Column:
        def held(event: Column) -> Column:
            return F.coalesce((event == state).cast("int"), F.lit(0))
        return held(F.col("event")) - held(before)

    tasks = known.select("service", "day", first.cast("int").alias("tasks"), change("STOPPED").alias("stopped"),
                         change("RUNNING").alias("running"), F.lit(0).alias("errors"))
    seen = errors.groupBy("seq").agg(F.min("service").alias("service"), F.min(F.to_date("ts")).alias("day"))
    failed = seen.select("service", "day", *[F.lit(0).alias(c) for c in ("tasks", "stopped", "running")],
                         F.lit(1).alias("errors"))
    counts = ("tasks", "stopped", "running", "errors")
    changes = tasks.unionByName(failed).groupBy("service", "day").agg(*[F.sum(c).alias(c) for c in counts])
    until = Window.partitionBy("service").orderBy("day")
    each_day = F.array(*[F.lit(d) for d in days if d is not None]).cast("array<date>")
    grid = services.select(F.col("name").alias("service"), F.explode(each_day).alias("day"))
    total = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in counts}
    return (grid.join(changes, ["service", "day"], "left")
            .select("service", "day", *[total[c].alias(c) for c in counts])
            .select("service", "day", F.col("errors").alias("error_count"), F.col("stopped").alias("restart_count"),
                    F.when(F.col("tasks") > 0, F.col("running") / F.col("tasks")).otherwise(0.0).alias("avg_uptime")))


def service_health_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history of every service's errors, restarts and uptime."""
    inputs = TelemetryInputs(spark, tables_dir)
    return health_trend(inputs.events, inputs.errors, inputs.services())
