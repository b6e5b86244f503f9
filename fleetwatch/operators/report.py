"""The composed activity report and the request listings built on it.

:func:`activity_report` joins the per-session and per-request operators
according to :class:`ReportOptions`; every enrichment is a join on the
snapshot, session and request keys, added only when its option asks for it,
so Spark prunes unused inputs entirely.
"""

from __future__ import annotations

import fnmatch
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import text as T
from fleetwatch.functions.asof import asof_lookup
from fleetwatch.operators import activity as A
from fleetwatch.operators import blocking as B
from fleetwatch.operators import locks as L
from fleetwatch.operators.common import (
    K,
    database_names,
    distinct_requests,
    distinct_sessions,
    distinct_texts,
    isolation_name,
    page_type,
    server_snapshots,
)

S = K + ["session_id"]
R = S + ["request_id"]


def collapse_processes(requests: DataFrame, sessions: DataFrame, waits: DataFrame) -> DataFrame:
    """One row per request, wait type, resource and blocker, folded from per-task wait rows.

    Tasks map to requests through the request's task list; a session without
    a request is request 0 (sleeping). A session blocked by itself counts as
    unblocked. Session attributes are spread over every row of the request.
    """
    tasks = distinct_requests(requests).select(*R, F.explode("tasks").alias("t")).select(
        *R, F.col("t.task_address").alias("waiting_task_address")
    )
    w = waits.filter(F.col("session_id").isNotNull()).dropDuplicates().join(tasks, S + ["waiting_task_address"], "left")
    blocker = F.when(F.col("blocking_session_id") == F.col("session_id"), F.lit(None)).otherwise(F.col("blocking_session_id"))
    folded = w.select(
        *S, F.coalesce("request_id", F.lit(0)).alias("request_id"), "wait_type", "resource_description",
        blocker.alias("blocking_session_id"), "wait_duration_ms", "waiting_task_address",
    ).groupBy(*R, "wait_type", "resource_description", "blocking_session_id").agg(
        F.max("wait_duration_ms").alias("wait_duration_ms"),
        F.countDistinct("waiting_task_address").alias("tasks"),
    )
    s = distinct_sessions(sessions).select(*S, "login_name", "host_name", "program_name", "open_transaction_count", "memory_usage", "most_recent_sql_handle")
    return folded.join(s, S, "left")


def attach_plans(requests: DataFrame, cache_stats: DataFrame, mode: int = 1) -> DataFrame:
    """Each request's plan: the live one, else the cached plan of its statement (mode 1) or batch (mode 2).

    Of several cached plans the one executed last counts.

    The cached row is the latest statistics sample not after the request's
    snapshot. ``plan_source`` says which plan was found. Beside a live plan too,
    ``last_plan_handle`` names the plan that last ran to its end.
    """
    if mode not in (1, 2):
        raise ValueError("mode must be 1 (statement) or 2 (batch)")
    r = distinct_requests(requests).select(*R, "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset")
    stats = cache_stats.select(
        "server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset", "kind",
        F.col("snapshot_ts").alias("stats_ts"), F.col("plan_handle").alias("cached_plan_handle"),
        "cached_time", F.col("last_execution_time").alias("last_plan_execution"),
    )
    if mode == 1:
        keys = ["server_id", "sql_handle", "statement_start_offset", "statement_end_offset"]
        stats = stats.filter(F.col("kind") == "statement")
    else:
        keys = ["server_id", "sql_handle"]
    found = ["cached_plan_handle", "cached_time", "last_plan_execution"]
    latest = F.max_by(F.struct(*found), F.struct("last_plan_execution", "cached_time", "cached_plan_handle"))
    stats = stats.groupBy(*keys, "stats_ts").agg(latest.alias("plan")).select(*keys, "stats_ts", "plan.*")
    j = asof_lookup(r, stats, keys, "snapshot_ts", "stats_ts", ["cached_plan_handle", "cached_time", "last_plan_execution"])
    live = F.col("plan_handle").isNotNull()
    return j.select(
        *R,
        F.coalesce("plan_handle", "cached_plan_handle").alias("query_plan_handle"),
        F.when(live, "live").when(F.col("cached_plan_handle").isNotNull(), "statement" if mode == 1 else "batch").alias("plan_source"),
        F.col("cached_plan_handle").alias("last_plan_handle"), "cached_time", "last_plan_execution",
    )


# Columns the report can be sorted by, and the named presets.
SORTABLE = [
    "session_id", "request_id", "start_time", "elapsed_ms", "login_time", "status", "login_name", "host_name",
    "program_name", "database_id", "cpu_time", "reads", "logical_reads", "writes", "wait_type", "wait_duration_ms",
    "blocking_session_id", "blocked_count", "tempdb_allocated_pages", "tempdb_current_pages", "memory_usage",
    "open_transaction_count", "percent_complete", "task_count", "context_switches", "pending_io", "tran_start_time",
    "command", "sql_text", "avg_elapsed_ms", "job_id",
]
SORT_PRESETS = {
    "cpu": [("cpu_time", False)],
    "reads": [("logical_reads", False)],
    "writes": [("writes", False)],
    "elapsed": [("elapsed_ms", False)],
    "blocking": [("blocked_count", False)],
    "tempdb": [("tempdb_current_pages", False)],
}


def sort_report(report: DataFrame, keys: list[tuple[str, bool]] | str | None = None) -> DataFrame:
    """Order the report and number it per snapshot (``rank``, a total order).

    ``keys`` is a list of (column, ascending) from :data:`SORTABLE`, the first
    mention of a column winning, or a preset name; ties fall back to start
    time, session and request id. Ordering happens inside each snapshot, so
    no task sorts the whole fleet.
    """
    if isinstance(keys, str):
        if keys not in SORT_PRESETS:
            raise ValueError(f"unknown sort preset: {keys}")
        keys = SORT_PRESETS[keys]
    seen, order = set(), []
    for col, asc in keys or [("start_time", True)]:
        if col not in SORTABLE:
            raise ValueError(f"column cannot be sorted on: {col}")
        if col not in report.columns:
            raise ValueError(f"the report has no column {col}")
        if col in seen:
            continue
        seen.add(col)
        order.append(F.col(col).asc_nulls_last() if asc else F.col(col).desc_nulls_last())
    for col in ("start_time", "session_id", "request_id"):
        if col not in seen and col in report.columns:
            order.append(F.col(col).asc_nulls_first())
    return report.withColumn("rank", F.row_number().over(Window.partitionBy(*K).orderBy(*order)).cast("bigint"))


def select_columns(report: DataFrame, patterns: list[str], always: tuple[str, ...] = ("server_id", "snapshot_ts")) -> DataFrame:
    """Project onto columns matching wildcard patterns, in first-match order, without repeats.

    Columns matching no pattern are left out; ``*`` keeps the rest in report
    order. Raises ``ValueError`` when no column remains.
    """
    chosen: list[str] = []
    for pattern in patterns:
        for col in report.columns:
            if col not in chosen and fnmatch.fnmatchcase(col.lower(), pattern.strip().lower()):
                chosen.append(col)
    if not chosen:
        raise ValueError("no report column matches the column patterns")
    return report.select(*[c for c in always if c not in chosen], *chosen)


@dataclass
class ReportOptions:
    """Options of the activity report (all off by default, like the plain listing)."""

    include: tuple[str, object] = ("session", 0)
    exclude: tuple[str, object] = ("session", 0)
    show_own: bool = False
    show_system: bool = False
    sleeping: int = 1
    full_text: bool = False
    task_level: int = 1
    transactions: bool = False
    locks: bool = False
    average_time: bool = False
    block_leaders: bool = False
    tempdb: bool = True
    agent_jobs: bool = False
    outer_command: bool = False
    plans: int = 0  # 1: of the statement, 2: of the batch
    deltas: bool = False
    session_options: bool = False
    blocked_resources: bool = False
    formatted: bool = False
    columns: list[str] = field(default_factory=lambda: ["*"])
    sort: list[tuple[str, bool]] | str | None = None

    def validate(self) -> None:
        if self.sleeping not in (0, 1, 2):
            raise ValueError("sleeping must be 0, 1 or 2")
        if self.task_level not in (0, 1, 2):
            raise ValueError("task_level must be 0, 1 or 2")
        if self.plans not in (0, 1, 2):
            raise ValueError("plans must be 0, 1 or 2")
        for kind, _ in (self.include, self.exclude):
            if kind not in ("session", *A.FILTER_FIELDS):
                raise ValueError(f"unknown filter type: {kind}")


def blocked_by_session(waits: DataFrame, catalog: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """The resources that each session's lock waits are for, with object names, as one sorted list per session."""
    named = L.with_objects(L.blocked_resources(waits, catalog).where("session_id is not null"), objects)
    what = ["lock_type", "database_name", "object_name", "schema_name", "index_name", "object_id", "hobt_id", "file_id", "page_id", "app_hash", "metadata_class"]
    return named.groupBy(*S).agg(F.array_sort(F.collect_set(F.struct(*what))).alias("blocked_resources"))


def activity_report(
    sessions: DataFrame,
    requests: DataFrame,
    waits: DataFrame,
    locks: DataFrame,
    servers: DataFrame,
    sql_texts: DataFrame,
    catalog: DataFrame,
    cache_stats: DataFrame | None = None,
    options: ReportOptions | None = None,
    objects: DataFrame | None = None,
) -> DataFrame:
    """The whole activity report: one row per sampled request or session, per snapshot.

    Each option adds the columns of its operator. ``objects`` names locked
    objects; without it they have ids only.
    """
    o = options or ReportOptions()
    o.validate()
    act = A.session_activity(sessions, requests)
    kept = A.filter_sessions(act, servers, o.include, o.exclude, o.show_own, o.show_system, o.sleeping)
    if o.block_leaders:
        with_blockers = B.include_blockers(kept, sessions, requests)
        kept = act.join(with_blockers.select(*S, "added"), S, "inner")
    rep = kept
    if o.task_level >= 1 or o.block_leaders:
        top = A.top_wait_per_request(waits).select(*S, F.col("wait_text").alias("wait_info"), F.col("wait_duration_ms"))
        rep = rep.join(top, S, "left")
    if o.task_level >= 2:
        tm = A.task_metrics(requests, servers).select(*R, "task_count", "pending_io", "context_switches", "thread_cpu_ms")
        ws = A.wait_summary(waits).select(*S, F.col("wait_info").alias("wait_summary"))
        rep = rep.join(tm, R, "left").join(ws, S, "left")
    texts = distinct_texts(sql_texts).select("server_id", "sql_handle", "text")
    rep = rep.join(texts, ["server_id", "sql_handle"], "left").withColumn(
        "sql_text", T.running_statement(F.col("text"), F.col("statement_start_offset"), F.col("statement_end_offset"), o.full_text)
    ).drop("text")
    if o.tempdb:
        # Temp space of the request (task space) or of the idle session (session space).
        alloc, current = A.space_pages(F.col("space"))
        rep = rep.withColumn("tempdb_allocated_pages", alloc).withColumn(
            "tempdb_current_pages", F.when(alloc.isNotNull(), current)
        )
    if o.transactions:
        rep = rep.join(A.transaction_log_writes(sessions, catalog), S, "left")
    if o.average_time and cache_stats is not None:
        rep = rep.join(A.historical_avg_elapsed(requests, cache_stats), R, "left")
    if o.block_leaders:
        rep = rep.join(B.block_leaders(sessions, requests), S, "left")
    if o.locks:
        tree = L.lock_tree(locks, catalog, objects).select(
            *K, F.col("request_session_id").alias("session_id"), F.col("request_request_id").alias("_lrid"), "lock_xml"
        )
        rep = rep.withColumn("_lrid", F.coalesce("request_id", F.lit(0))).join(tree, S + ["_lrid"], "left").drop("_lrid")
    if o.plans and cache_stats is not None:
        rep = rep.join(attach_plans(requests, cache_stats, o.plans), R, "left")
    if o.deltas:
        rep = rep.join(A.snapshot_deltas(requests, servers), R, "left")
    if o.session_options:
        rep = rep.join(A.session_options(sessions, requests), S, "left")
    if o.blocked_resources:
        rep = rep.join(blocked_by_session(waits, catalog, objects), S, "left")
    if o.agent_jobs:
        rep = rep.withColumn("job_id", T.agent_job_id(F.col("program_name"))).withColumn("job_step", T.agent_job_step(F.col("program_name")))
    if o.outer_command:
        rep = rep.withColumn("outer_command", T.export_safe(F.col("input_buffer")))
    if o.formatted:
        rep = rep.withColumns(A.display_columns())
    rep = rep.drop(
        "is_user_process", "statement_start_offset", "statement_end_offset",
        "input_buffer", "space",
    ).withColumnRenamed("session_open_transaction_count", "open_transaction_count")
    rep = sort_report(rep, o.sort)
    return select_columns(rep, o.columns + ["rank"])


# Wait types of idle requests hidden from the executing-requests listing.
IDLE_WAITS = ("WAITFOR", "SP_SERVER_DIAGNOSTICS_SLEEP", "TRACEWRITE", "BROKER_RECEIVE_WAITFOR")
ACTIVE_STATUS = ("running", "runnable", "suspended", "rollback")


def session_statements(sessions: DataFrame, requests: DataFrame, texts: DataFrame) -> DataFrame:
    """What each session runs, or ran last when it is idle: (server_id, snapshot_ts, session_id, statement).

    Of several requests the one with the lowest id counts. An idle session is
    known by the batch behind its last handle, else by its input buffer.
    """
    texts = texts.select("server_id", "sql_handle", "text")
    first = distinct_requests(requests).groupBy(*S).agg(
        F.min_by(F.struct("sql_handle", "statement_start_offset", "statement_end_offset"), "request_id").alias("r")
    )
    both = distinct_sessions(sessions).select(*S, "most_recent_sql_handle", "input_buffer").join(first, S, "full_outer")
    both = both.withColumn("sql_handle", F.coalesce("r.sql_handle", "most_recent_sql_handle")).join(texts, ["server_id", "sql_handle"], "left")
    running = T.running_statement(F.col("text"), F.col("r.statement_start_offset"), F.col("r.statement_end_offset"))
    return both.select(*S, F.coalesce(F.when(F.col("r.sql_handle").isNotNull(), running).otherwise(F.col("text")), "input_buffer").alias("statement"))


def currently_executing(
    sessions: DataFrame,
    requests: DataFrame,
    servers: DataFrame,
    sql_texts: DataFrame,
    catalog: DataFrame,
    include_system: bool = False,
    objects: DataFrame | None = None,
) -> DataFrame:
    """Active requests with task totals, temp writes, server CPUs, log use, object and blocker statement.

    Task counters are summed per request before joining, so request totals
    are not multiplied by the task count; elapsed time is floored at 0. A
    blocker that runs nothing shows its last batch. ``objects`` names the
    module that a statement belongs to.
    """
    r = distinct_requests(requests).filter(F.col("status").isin(*ACTIVE_STATUS))
    if not include_system:
        r = r.filter(F.col("wait_type").isNull() | ~F.col("wait_type").isin(*IDLE_WAITS))
    tasks = F.coalesce("tasks", F.array())
    r = r.select(
        "*",
        F.aggregate(tasks, F.lit(0).cast("bigint"), lambda a, t: a + F.coalesce(t["pending_io_count"], F.lit(0))).alias("pending_io"),
        (F.col("task_space.user_objects_alloc_page_count") + F.col("task_space.internal_objects_alloc_page_count")).alias("tempdb_writes_pages"),
    )
    s = distinct_sessions(sessions).select(*S, "login_name", "host_name", "program_name")
    texts = distinct_texts(sql_texts)
    modules = L.with_objects(texts.select("server_id", "sql_handle", "text", F.col("dbid").alias("database_id"), F.col("objectid").alias("object_id"), F.lit(None).cast("bigint").alias("hobt_id")), objects)
    modules = modules.select("server_id", "sql_handle", "text", "object_id", "object_name", "schema_name")
    srv = server_snapshots(servers).select(*K, "cpu_count")
    logs = catalog.select(
        "server_id", "database_id",
        F.when(F.col("log_size_kb") > 0, F.round(F.col("log_used_kb") * 100.0 / F.col("log_size_kb"), 2)).alias("log_used_pct"),
        "snapshot_ts",
    ).groupBy("server_id", "database_id").agg(F.max_by("log_used_pct", "snapshot_ts").alias("log_used_pct"))
    blockers = r.where("blocking_session_id > 0").select(*K, F.col("blocking_session_id").alias("session_id")).distinct()
    blockers = blockers.join(session_statements(sessions, requests, texts), S).select(
        *K, F.col("session_id").alias("blocking_session_id"), F.col("statement").alias("blocker_statement")
    )
    j = (
        r.join(s, S, "left")
        .join(modules, ["server_id", "sql_handle"], "left")
        .join(srv, K, "left")
        .join(logs, ["server_id", "database_id"], "left")
        .join(database_names(catalog), ["server_id", "database_id"], "left")
        .join(blockers, [*K, "blocking_session_id"], "left")
    )
    statement = T.running_statement(F.col("text"), F.col("statement_start_offset"), F.col("statement_end_offset"))
    return j.select(
        *R, "status", "command", "database_id", "database_name", "object_id", "schema_name", "object_name", "login_name", "host_name", "program_name",
        "cpu_time", "reads", "logical_reads", "writes", "pending_io", "tempdb_writes_pages", F.greatest(F.col("total_elapsed_time"), F.lit(0)).alias("elapsed_ms"),
        "wait_type", "wait_time", "blocking_session_id", "percent_complete", F.col("cpu_count").alias("server_cpus"),
        "log_used_pct", statement.alias("statement"), "blocker_statement",
    )


def running_requests(
    requests: DataFrame,
    sessions: DataFrame,
    waits: DataFrame,
    sql_texts: DataFrame,
    cache_stats: DataFrame,
) -> DataFrame:
    """User requests with statement, plan, completion estimate, I/O, wait page type, grant and temp use.

    ``net_temp_mb`` is session plus task temporary space held; ``rank`` orders
    each snapshot longest-running first.
    """
    r = distinct_requests(requests).filter(F.col("session_id") > 50)
    s = distinct_sessions(sessions).select(*S, "is_user_process", "group_id", "session_space", "login_name")
    j = r.join(s, S, "left").filter(F.coalesce("is_user_process", F.lit(True)))
    plans = attach_plans(requests, cache_stats).select(*R, "query_plan_handle", "plan_source")
    texts = distinct_texts(sql_texts).select("server_id", "sql_handle", "text")
    j = j.join(plans, R, "left").join(texts, ["server_id", "sql_handle"], "left")
    page = F.when(F.col("wait_resource").rlike(r"^\d+:\d+:\d+$"), F.split_part(F.col("wait_resource"), F.lit(":"), F.lit(3)).try_cast("bigint"))
    three = page_type(page)

    def held(space: Column) -> Column:
        return (
            space["user_objects_alloc_page_count"] + space["internal_objects_alloc_page_count"]
            - space["user_objects_dealloc_page_count"] - space["internal_objects_dealloc_page_count"]
        )

    net_pages = F.coalesce(held(F.col("session_space")), F.lit(0)) + F.coalesce(held(F.col("task_space")), F.lit(0))
    g = F.col("memory_grant")
    out = j.select(
        *R, "status", "command", "login_name", "database_id",
        T.running_statement(F.col("text"), F.col("statement_start_offset"), F.col("statement_end_offset")).alias("statement"),
        "query_plan_handle", "plan_source", "percent_complete",
        F.when(F.col("estimated_completion_time") > 0, F.timestamp_add("MILLISECOND", F.col("estimated_completion_time"), F.col("snapshot_ts"))).alias("estimated_finish"),
        "cpu_time", "reads", "logical_reads", "writes", "total_elapsed_time", "wait_type", "wait_time", "wait_resource",
        F.when(three.isin("PFS", "GAM", "SGAM"), three).alias("wait_page_type"),
        isolation_name(F.col("transaction_isolation_level")).alias("isolation_level"),
        (g["requested_memory_kb"] / 1024.0).alias("requested_memory_mb"),
        (g["granted_memory_kb"] / 1024.0).alias("granted_memory_mb"),
        g["wait_time_ms"].alias("grant_wait_ms"),
        (net_pages * 8 / 1024.0).alias("net_temp_mb"),
        F.col("group_id").alias("workload_group_id"),
    )
    order = Window.partitionBy(*K).orderBy(F.col("total_elapsed_time").desc_nulls_last(), "session_id", "request_id")
    return out.withColumn("rank", F.row_number().over(order).cast("bigint"))
