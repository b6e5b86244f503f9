"""Session and request activity at each snapshot of each server.

All joins, groups and windows include ``server_id`` and ``snapshot_ts`` (and
the session or request ids), so the work spreads over servers and
snapshots; no window spans a whole server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import text as T
from fleetwatch.functions.asof import asof_lookup
from fleetwatch.operators.common import (
    K,
    database_names,
    distinct_requests,
    distinct_sessions,
    distinct_texts,
    isolation_name,
    max_non_null,
    page_type,
    server_snapshots,
    sum_non_null,
)

S = K + ["session_id"]
R = S + ["request_id"]

# 1900-01-01 stands for "never" in last request end times.
_NEVER = "1900-01-01"


def session_activity(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per session and request that belongs to it, request values winning.

    A request belongs to the session row of the same snapshot and id when it
    did not start before the session's login. A session without one gives a
    row with NULL request_id; requests without a session row are dropped.
    Start time falls back from the request start to the last batch end to the
    login time; elapsed time is measured up to the snapshot, floored at 0.
    """
    s = distinct_sessions(sessions).alias("s")
    r = distinct_requests(requests).alias("r")
    cond = [F.col(f"s.{c}") == F.col(f"r.{c}") for c in S] + [F.col("r.start_time") >= F.col("s.login_time")]
    j = s.join(r, cond, "left")
    has_req = F.col("r.request_id").isNotNull()

    def pick(c: str) -> Column:
        return F.when(has_req, F.col(f"r.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    last_end = F.col("s.last_request_end_time")
    start = F.coalesce(
        F.col("r.start_time"),
        F.when(last_end.isNotNull() & (F.to_date(last_end) != F.lit(_NEVER)), last_end),
        F.col("s.login_time"),
    )
    elapsed = F.greatest(
        F.floor((F.unix_micros(F.col("s.snapshot_ts")) - F.unix_micros(start)) / 1000), F.lit(0)
    ).cast("bigint")
    return j.select(
        *[F.col(f"s.{c}").alias(c) for c in S],
        F.col("r.request_id").alias("request_id"),
        F.col("s.login_time").alias("login_time"),
        pick("status"),
        F.col("s.login_name").alias("login_name"),
        F.col("s.host_name").alias("host_name"),
        F.col("s.program_name").alias("program_name"),
        pick("database_id"),
        pick("cpu_time"),
        pick("reads"),
        pick("logical_reads"),
        pick("writes"),
        start.alias("start_time"),
        elapsed.alias("elapsed_ms"),
        F.col("s.is_user_process").alias("is_user_process"),
        F.col("s.open_transaction_count").alias("session_open_transaction_count"),
        F.col("s.input_buffer").alias("input_buffer"),
        F.col("r.sql_handle").alias("sql_handle"),
        F.col("r.plan_handle").alias("plan_handle"),
        F.col("r.statement_start_offset").alias("statement_start_offset"),
        F.col("r.statement_end_offset").alias("statement_end_offset"),
        F.col("r.blocking_session_id").alias("blocking_session_id"),
        F.col("r.wait_type").alias("wait_type"),
        F.col("r.wait_time").alias("wait_time"),
        F.col("r.command").alias("command"),
        F.col("r.percent_complete").alias("percent_complete"),
        F.col("r.granted_query_memory").alias("granted_query_memory"),
        F.col("s.memory_usage").alias("memory_usage"),
        F.when(has_req, F.col("r.task_space")).otherwise(F.col("s.session_space")).alias("space"),
    )


SESSION_ACTIVITY_COLUMNS = [
    "server_id", "snapshot_ts", "session_id", "request_id", "login_time", "status", "login_name",
    "host_name", "program_name", "database_id", "cpu_time", "reads", "logical_reads", "writes",
    "start_time", "elapsed_ms",
]


def top_wait_per_request(waits: DataFrame) -> DataFrame:
    """The most telling wait of each waiting session at each snapshot.

    Parallel-exchange waits (CXPACKET) and zero-length waits only place the
    session in the output. Lock waits win, then the longest, then the highest
    blocker id, the lowest execution context and the lowest task address.
    """
    w = waits.filter(F.col("session_id").isNotNull()).dropDuplicates()
    blank = (F.col("wait_type") == "CXPACKET") | (F.col("wait_duration_ms") == 0)
    lock = F.col("wait_type").startswith("LCK_M_")
    big = F.lit(2**62)
    key = F.struct(
        F.coalesce(blank, F.lit(False)).alias("blank"),
        ~F.coalesce(lock, F.lit(False)).alias("not_lock"),
        (-F.coalesce(F.col("wait_duration_ms"), -big)).alias("dur"),
        (-F.coalesce(F.col("blocking_session_id"), -big)).alias("blk"),
        F.coalesce(F.col("exec_context_id"), big).alias("ctx"),
        F.col("waiting_task_address").alias("addr"),
    )
    chosen = w.groupBy(*S).agg(
        F.min_by(
            F.struct(
                F.coalesce(blank, F.lit(False)).alias("blank"),
                "wait_type", "wait_duration_ms", "blocking_session_id", "resource_description",
            ),
            key,
        ).alias("c")
    )
    ok = ~F.col("c.blank")
    return chosen.select(
        *S,
        F.when(ok, F.col("c.wait_type")).alias("wait_type"),
        F.when(ok, F.col("c.wait_duration_ms")).alias("wait_duration_ms"),
        F.when(ok, F.col("c.blocking_session_id")).alias("blocking_session_id"),
        F.when(ok, F.col("c.resource_description")).alias("resource_description"),
        F.when(ok, F.concat(F.lit("("), F.col("c.wait_duration_ms").cast("string"), F.lit("ms)"), F.col("c.wait_type"))).alias("wait_text"),
    )


def wait_summary(waits: DataFrame) -> DataFrame:
    """Per waiting session: each wait type with task count and min/avg/max wait.

    Entry text is ``(Nx: Tms)TYPE`` where T is one value when all are equal,
    ``min/max`` for two tasks and ``min/avg/max`` otherwise; entries are
    ordered by count descending, then type, and joined by ', '.
    """
    w = waits.filter(F.col("session_id").isNotNull() & (F.col("wait_duration_ms") > 0))
    per_task = w.groupBy(*S, "wait_type", "waiting_task_address").agg(F.max("wait_duration_ms").alias("d"))
    per_type = per_task.groupBy(*S, "wait_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("d").alias("mn"), F.max("d").alias("mx"), F.sum("d").alias("sm")
    )
    avg = F.expr("sm div n")
    timing = (
        F.when(F.col("mn") == F.col("mx"), F.col("mn").cast("string"))
        .when(F.col("n") == 2, F.concat_ws("/", F.col("mn").cast("string"), F.col("mx").cast("string")))
        .otherwise(F.concat_ws("/", F.col("mn").cast("string"), avg.cast("string"), F.col("mx").cast("string")))
    )
    entry = F.concat(F.lit("("), F.col("n").cast("string"), F.lit("x: "), timing, F.lit("ms)"), F.coalesce(F.col("wait_type"), F.lit("")))
    entries = per_type.select(*S, F.struct((-F.col("n")).alias("o"), F.col("wait_type").alias("t"), entry.alias("e")).alias("x"))
    return entries.groupBy(*S).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("x")), lambda x: x["e"]), ", ").alias("wait_info"),
        F.countDistinct(F.col("x.t")).alias("wait_types"),
    )


_PAGE_RESOURCE = r"^(\d+):(\d+):(\d+)$"


def page_wait_resources(waits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Page latch waits resolved to database, file, page and allocation page kind."""
    w = waits.filter(
        (F.col("wait_type").startswith("PAGELATCH_") | F.col("wait_type").startswith("PAGEIOLATCH_"))
        & F.col("resource_description").rlike(_PAGE_RESOURCE)
    ).dropDuplicates()
    parts = w.select(
        *K, "waiting_task_address", "session_id", "wait_type",
        F.regexp_extract("resource_description", _PAGE_RESOURCE, 1).try_cast("bigint").alias("database_id"),
        F.regexp_extract("resource_description", _PAGE_RESOURCE, 2).try_cast("bigint").alias("file_id"),
        F.regexp_extract("resource_description", _PAGE_RESOURCE, 3).try_cast("bigint").alias("page_id"),
    ).withColumn("page_type", page_type(F.col("page_id")))
    return parts.join(database_names(catalog), ["server_id", "database_id"], "left").select(
        *K, "waiting_task_address", "session_id", "wait_type", "database_id", "file_id", "page_id",
        "page_type", "database_name",
    )


def space_pages(space: Column) -> tuple[Column, Column]:
    alloc = space["user_objects_alloc_page_count"] + space["internal_objects_alloc_page_count"]
    current = F.greatest(
        alloc - space["user_objects_dealloc_page_count"] - space["internal_objects_dealloc_page_count"], F.lit(0)
    )
    return alloc, current


def tempdb_usage(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Temporary-space pages allocated and held per request, or per idle session."""
    s = distinct_sessions(sessions).select(*S, "session_space")
    r = distinct_requests(requests).select(*R, "task_space")
    j = s.join(r, S, "left")
    space = F.when(F.col("request_id").isNotNull(), F.col("task_space")).otherwise(F.col("session_space"))
    alloc, current = space_pages(space)
    return j.select(*R, alloc.alias("allocated_pages"), F.when(alloc.isNotNull(), current).alias("current_pages"))


def task_metrics(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Per request: tasks, pending I/O, context switches, thread CPU, longest runnable wait."""
    r = distinct_requests(requests).select(*R, "tasks")
    ticks = server_snapshots(servers).select(*K, "ms_ticks")
    j = r.join(ticks, K, "left")
    tasks = F.coalesce(F.col("tasks"), F.array())
    runnable = F.filter(tasks, lambda t: t["task_state"] == "RUNNABLE")
    return j.select(
        *R,
        F.size(tasks).cast("bigint").alias("task_count"),
        sum_non_null(tasks, lambda t: t["pending_io_count"]).alias("pending_io"),
        sum_non_null(tasks, lambda t: t["context_switches_count"]).alias("context_switches"),
        sum_non_null(tasks, lambda t: t["usermode_time_ms"] + t["kernel_time_ms"]).alias("thread_cpu_ms"),
        max_non_null(runnable, lambda t: F.col("ms_ticks") - t["wait_resumed_ms_ticks"]).alias("max_runnable_ms"),
    )


def historical_avg_elapsed(requests: DataFrame, cache_stats: DataFrame) -> DataFrame:
    """Past average run time (ms) of each running statement, from cached statistics."""
    keys = ["server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"]
    r = distinct_requests(requests).filter(F.col("sql_handle").isNotNull()).select(*R, *keys[1:])
    stats = cache_stats.filter(F.col("kind") == "statement").select(
        *keys, F.col("snapshot_ts").alias("stats_ts"), "total_elapsed_time", "execution_count"
    ).dropDuplicates(keys + ["stats_ts"])
    j = asof_lookup(r, stats, keys, "snapshot_ts", "stats_ts", ["total_elapsed_time", "execution_count"])
    avg = F.when(F.col("execution_count") != 0, F.expr("total_elapsed_time div execution_count div 1000"))
    return j.select(*R, avg.alias("avg_elapsed_ms"))


def transaction_log_writes(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per session: start of its open transactions and log written per database."""
    s = distinct_sessions(sessions).select(*S, F.explode("transactions").alias("t"))
    t = s.filter((F.col("t.database_id") != 32767) & (F.col("t.transaction_begin_time") <= F.col("snapshot_ts")))
    per_db = t.groupBy(*S, F.col("t.database_id").alias("database_id")).agg(
        F.min("t.transaction_begin_time").alias("b"),
        F.sum("t.log_record_count").alias("rec"),
        F.sum("t.log_bytes_used").alias("bytes"),
    )
    named = per_db.join(database_names(catalog), ["server_id", "database_id"], "left").withColumn(
        "nm", F.coalesce(F.col("database_name"), F.col("database_id").cast("string"))
    )
    entry = F.concat(F.col("nm"), F.lit(": "), F.col("rec").cast("string"), F.lit(" ("), F.expr("bytes div 1024").cast("string"), F.lit(" kB)"))
    return named.groupBy(*S).agg(
        F.min("b").alias("tran_start_time"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("nm").alias("n"), entry.alias("e")))), lambda x: x["e"]), ", ").alias("tran_log_writes"),
    )


def statement_text(requests: DataFrame, sql_texts: DataFrame, full: bool = False) -> DataFrame:
    """The statement each request runs, cut from its batch text by byte offsets."""
    r = distinct_requests(requests).filter(F.col("sql_handle").isNotNull()).select(
        *R, "sql_handle", "statement_start_offset", "statement_end_offset"
    )
    texts = distinct_texts(sql_texts).select("server_id", "sql_handle", "text")
    j = r.join(texts, ["server_id", "sql_handle"], "left")
    stmt = T.running_statement(F.col("text"), F.col("statement_start_offset"), F.col("statement_end_offset"), full)
    return j.select(*R, stmt.alias("sql_text"))


_FLAGS = [
    "quoted_identifier", "arithabort", "ansi_null_dflt_on", "ansi_defaults", "ansi_warnings",
    "ansi_padding", "ansi_nulls", "concat_null_yields_null",
]


def session_options(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Each session's settings; the request (lowest id) overrides isolation, lock timeout, priority."""
    s = distinct_sessions(sessions)
    r = distinct_requests(requests).groupBy(*S).agg(
        F.min_by(F.struct("transaction_isolation_level", "lock_timeout", "deadlock_priority"), "request_id").alias("r")
    )
    j = s.join(r, S, "left")
    has = F.col("r").isNotNull()

    def win(c: str) -> Column:
        return F.when(has, F.col(f"r.{c}")).otherwise(F.col(c))

    flags = [F.when(F.col(c), "ON").when(~F.col(c), "OFF").alias(c) for c in _FLAGS]
    return j.select(
        *S, "text_size", "language", "date_format", "date_first", *flags,
        isolation_name(win("transaction_isolation_level"), compact=True).alias("isolation_level"),
        win("lock_timeout").alias("lock_timeout"),
        win("deadlock_priority").alias("deadlock_priority"),
    )


_DELTA_COUNTERS = ["reads", "logical_reads", "writes", "cpu_time", "used_memory", "tempdb_alloc", "tempdb_current", "context_switches", "thread_cpu"]


def request_counters(requests: DataFrame) -> DataFrame:
    """Counters of each distinct request row used for deltas."""
    alloc, _ = space_pages(F.col("task_space"))
    ts = F.col("task_space")
    current = alloc - ts["user_objects_dealloc_page_count"] - ts["internal_objects_dealloc_page_count"]
    tasks = F.coalesce(F.col("tasks"), F.array())
    return distinct_requests(requests).select(
        *R, "start_time", "reads", "logical_reads", "writes", "cpu_time",
        F.col("granted_query_memory").alias("used_memory"),
        alloc.alias("tempdb_alloc"),
        current.alias("tempdb_current"),
        sum_non_null(tasks, lambda t: t["context_switches_count"]).alias("context_switches"),
        sum_non_null(tasks, lambda t: t["usermode_time_ms"] + t["kernel_time_ms"]).alias("thread_cpu"),
    )


def delta_columns(cur: str = "c", prev: str = "p") -> list[Column]:
    """Delta expressions between aliased current and previous counter rows."""
    found = F.col(f"{prev}.request_id").isNotNull()

    def diff(c: str) -> Column:
        return F.when(found, F.col(f"{cur}.{c}") - F.col(f"{prev}.{c}"))

    def positive(d: Column) -> Column:
        return F.when(d >= 0, d)

    cpu, thread = diff("cpu_time"), diff("thread_cpu")
    cpu_best = F.when((thread > 0) & (thread > cpu), thread).otherwise(cpu)
    return [
        positive(diff("reads")).alias("reads_delta"),
        positive(diff("logical_reads")).alias("logical_reads_delta"),
        positive(diff("writes")).alias("writes_delta"),
        positive(cpu_best).alias("cpu_delta"),
        positive(diff("used_memory")).alias("used_memory_delta"),
        positive(diff("tempdb_alloc")).alias("tempdb_alloc_delta"),
        diff("tempdb_current").alias("tempdb_current_delta"),
        positive(diff("context_switches")).alias("context_switches_delta"),
    ]


DELTA_OUTPUT = [
    "server_id", "snapshot_ts", "session_id", "request_id", "reads_delta", "logical_reads_delta",
    "writes_delta", "cpu_delta", "used_memory_delta", "tempdb_alloc_delta", "tempdb_current_delta",
    "context_switches_delta",
]


def previous_snapshot(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Each request snapshot with its server's previous sampled snapshot time."""
    snaps = requests.select(*K).distinct()
    server_times = servers.select("server_id", F.col("snapshot_ts").alias("prev_ts")).distinct()
    return asof_lookup(snaps, server_times, ["server_id"], "snapshot_ts", "prev_ts", ["prev_ts"], inclusive=False)


def snapshot_deltas(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Change in each request's counters since the server's previous snapshot.

    A delta is NULL unless the previous snapshot holds the same request with
    the same start time; negative deltas are NULL except for current temp
    space; CPU takes the thread CPU change when that is positive and larger.
    """
    counters = request_counters(requests)
    cur = counters.join(previous_snapshot(requests, servers), K, "left").alias("c")
    prev = counters.alias("p")
    cond = [
        F.col("c.server_id") == F.col("p.server_id"),
        F.col("c.prev_ts") == F.col("p.snapshot_ts"),
        F.col("c.session_id") == F.col("p.session_id"),
        F.col("c.request_id") == F.col("p.request_id"),
        F.col("c.start_time") == F.col("p.start_time"),
    ]
    return cur.join(prev, cond, "left").select(*[F.col(f"c.{k}") for k in R], *delta_columns())


def agent_job_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of agent job steps with job id and step from the program name."""
    s = distinct_sessions(sessions).filter(F.lower("program_name").startswith("sqlagent - tsql jobstep (job 0x"))
    return s.select(*S, T.agent_job_id(F.col("program_name")).alias("job_id"), T.agent_job_step(F.col("program_name")).alias("step_id"))


def _thousands(col: Column, width: int = 19) -> Column:
    text = F.format_number(col, 0)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def display_columns() -> dict[str, Column]:
    """Display forms by column name: elapsed time as dd hh:mm:ss.mss, counters with separators."""
    ms = F.col("elapsed_ms")
    days = F.expr("elapsed_ms div 86400000")
    width = F.greatest(F.max(F.length(days.cast("string"))).over(Window.partitionBy(*K)), F.lit(2))
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        F.expr("(elapsed_ms div 3600000) % 24"), F.expr("(elapsed_ms div 60000) % 60"),
        F.expr("(elapsed_ms div 1000) % 60"), ms % 1000,
    )
    elapsed = F.concat(F.lpad(days.cast("string"), width, "0"), F.lit(" "), clock)
    return {
        "elapsed_text": F.when(ms.isNotNull(), elapsed),
        "reads_text": _thousands(F.col("reads")),
        "writes_text": _thousands(F.col("writes")),
        "cpu_text": _thousands(F.col("cpu_time")),
    }


def format_activity(activity: DataFrame) -> DataFrame:
    """Each row's key and its display forms."""
    shown = [column.alias(name) for name, column in display_columns().items()]
    return activity.select(*R, *shown, F.col("request_id").cast("string").alias("request_id_text"))


FILTER_FIELDS = {"program": "program_name", "database": "database_id", "login": "login_name", "host": "host_name"}


def _filter_match(kind: str, value) -> Column | None:
    """Rows matching one session filter; None when the filter is disabled."""
    if kind == "session":
        sid = int(value or 0)
        return None if sid == 0 else (F.col("session_id") == sid)
    if value is None or value == "":
        return None
    field = F.col(FILTER_FIELDS[kind]).cast("string")
    pattern = str(value).replace("\\", "\\\\")  # a backslash, as in DOMAIN\\user, stands for itself
    return F.coalesce(field.ilike(pattern), F.lit(False))


def filter_sessions(
    activity: DataFrame,
    servers: DataFrame,
    include: tuple[str, object] = ("session", 0),
    exclude: tuple[str, object] = ("session", 0),
    show_own: bool = False,
    show_system: bool = False,
    sleeping: int = 1,
) -> DataFrame:
    """Activity rows kept by one include and one exclude filter and the default hiding rules.

    Filters match a session id exactly, or program, database id, login or host
    with ``%`` and ``_`` wildcards, case-insensitive. The collector's own
    session and system sessions are hidden unless asked for; ``sleeping``
    0 hides rows without a request, 1 keeps them only with an open
    transaction, 2 keeps all.
    """
    for kind, _ in (include, exclude):
        if kind != "session" and kind not in FILTER_FIELDS:
            raise ValueError(f"unknown filter type: {kind}")
    if sleeping not in (0, 1, 2):
        raise ValueError("sleeping must be 0, 1 or 2")
    out = activity
    inc = _filter_match(*include)
    if inc is not None:
        out = out.filter(inc)
    exc = _filter_match(*exclude)
    if exc is not None:
        out = out.filter(~exc)
    if not show_own:
        own = server_snapshots(servers).select(*K, "collector_session_id")
        out = out.join(own, K, "left").filter(
            F.col("collector_session_id").isNull() | (F.col("session_id") != F.col("collector_session_id"))
        ).drop("collector_session_id")
    if not show_system:
        out = out.filter(~(F.col("is_user_process") == F.lit(False)) | F.col("is_user_process").isNull())
    no_request = F.col("request_id").isNull()
    if sleeping == 0:
        out = out.filter(~no_request)
    elif sleeping == 1:
        out = out.filter(~no_request | (F.col("session_open_transaction_count") > 0))
    return out


CONTAINS_FIELDS = {"program": "program_name", "login": "login_name", "host": "host_name"}


def filter_contains(activity: DataFrame, field: str, value: str) -> DataFrame:
    """Rows whose session id equals, or program/login/host contains, ``value``; numbered by start time."""
    if field == "session":
        try:
            sid = int(value)
        except (TypeError, ValueError):
            return activity.limit(0).withColumn("pos", F.lit(None).cast("bigint"))
        kept = activity.filter(F.col("session_id") == sid)
    elif field in CONTAINS_FIELDS:
        kept = activity.filter(F.coalesce(F.lower(F.col(CONTAINS_FIELDS[field])).contains(value.lower()), F.lit(False)))
    else:
        raise ValueError(f"unknown field: {field}")
    w = Window.partitionBy(*K).orderBy(
        F.col("start_time").asc_nulls_first(), "session_id", F.col("request_id").asc_nulls_first()
    )
    return kept.withColumn("pos", F.row_number().over(w).cast("bigint"))


def export_report(sessions: DataFrame, spreadsheet: bool = False) -> DataFrame:
    """Captured batch text made safe to export."""
    return distinct_sessions(sessions).select(*S, T.export_safe(F.col("input_buffer"), spreadsheet).alias("input_buffer_clean"))


def open_transactions(sessions: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active user transactions of sessions running a request, per database, with age."""
    s = distinct_sessions(sessions).join(requests.select(*S), S, "left_semi")
    t = s.select(*S, "login_name", "host_name", F.explode("transactions").alias("t")).filter(
        (F.col("t.transaction_state") == 2) & (F.col("t.is_user_transaction") == F.lit(True))
    )
    t = t.select(
        *S, "login_name", "host_name",
        F.col("t.transaction_id").alias("transaction_id"),
        F.col("t.database_id").alias("database_id"),
        F.col("t.transaction_begin_time").alias("transaction_begin_time"),
    )
    age = F.floor((F.unix_micros("snapshot_ts") - F.unix_micros("transaction_begin_time")) / 1_000_000).cast("bigint")
    return t.join(database_names(catalog), ["server_id", "database_id"], "left").select(
        *S, "transaction_id", "database_id", "database_name", "transaction_begin_time", age.alias("age_seconds"),
        "login_name", "host_name",
    )


def wait_resource_labels(waits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each waiting task with a readable label of what it waits on.

    Page latches read as ``database:file:page (page kind)`` with the database
    name; parallel exchanges as the plan node id; lock waits as lock kind and
    object or storage unit; remote calls as the linked server; thread-pool
    waits as ``threadpool``. Anything else keeps its description.
    """
    w = waits.filter(F.col("session_id").isNotNull()).dropDuplicates()
    d = F.col("resource_description")
    page = F.when(d.rlike(_PAGE_RESOURCE), F.regexp_extract(d, _PAGE_RESOURCE, 3).try_cast("bigint"))
    dbid = F.coalesce(
        F.when(d.rlike(_PAGE_RESOURCE), F.regexp_extract(d, _PAGE_RESOURCE, 1).try_cast("bigint")),
        F.regexp_extract(d, r"(?:^|\s)dbid=(\d+)", 1).try_cast("bigint"),
    )
    node = F.regexp_extract(d, r"nodeId=(\d+)", 1)
    lock_kind = F.regexp_extract(d, r"^\s*(\w+lock)\b", 1)
    obj = F.coalesce(
        F.regexp_extract(d, r"objid=(\d+)", 1).try_cast("bigint"),
        F.regexp_extract(d, r"associatedObjectId=(\d+)", 1).try_cast("bigint"),
        F.regexp_extract(d, r"hobtid=(\d+)", 1).try_cast("bigint"),
    )
    remote = F.regexp_extract(d, r"RemoteServer=(\S+)", 1)
    shaped = w.select(*K, "waiting_task_address", "session_id", "wait_type", "wait_duration_ms", "resource_description",
                      page.alias("_page"), dbid.alias("database_id"), node.alias("_node"), lock_kind.alias("_lock"),
                      obj.alias("_obj"), remote.alias("_remote"))
    named = shaped.join(database_names(catalog), ["server_id", "database_id"], "left")
    label = (
        F.when(F.col("_page").isNotNull(), F.concat(
            F.coalesce(F.col("database_name"), F.col("database_id").cast("string")), F.lit(":"),
            F.regexp_extract(d, _PAGE_RESOURCE, 2), F.lit(":"), F.col("_page").cast("string"),
            F.lit(" ("), page_type(F.col("_page")), F.lit(")"),
        ))
        .when(F.col("_node") != "", F.concat(F.lit("exchange node "), F.col("_node")))
        .when(F.col("_lock") != "", F.concat_ws(" ", F.col("_lock"), F.coalesce(F.col("database_name"), F.col("database_id").cast("string")),
                                               F.col("_obj").cast("string")))
        .when(F.col("_remote") != "", F.concat(F.lit("remote "), F.col("_remote")))
        .when(F.col("wait_type") == "THREADPOOL", F.lit("threadpool"))
        .otherwise(d)
    )
    return named.select(*K, "waiting_task_address", "session_id", "wait_type", "wait_duration_ms", "database_id",
                        "database_name", label.alias("resource_label"))
