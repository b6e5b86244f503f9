"""Event-file analytics: ingest, errors, completed statements, deadlocks.

Captured events arrive as one row per event with the XML document in
``event_data``. Every job parses a row at most once, right after a cheap
filter on the event name column (pushed into the Parquet scan), and drops
exact repeated rows (overlapping reads of the same capture file) on the
row's key columns plus a digest of the raw document, so the shuffle that
removes repeats carries parsed fields instead of whole documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import text as T
from fleetwatch.functions import xml as X
from fleetwatch.functions.sequence import numbered, time_bucket
from fleetwatch.operators.common import database_names, distinct_texts

ERROR_EVENT = "error_reported"
STATEMENT_EVENTS = ("sql_statement_completed", "sp_statement_completed", "rpc_completed", "sql_batch_completed")
DEADLOCK_EVENT = "xml_deadlock_report"

# Enough of an event to know its kind and time; the whole document is still checked.
_HEADER_SCHEMA = "_name STRING, _timestamp STRING, _corrupt_record STRING"

# Columns identifying one raw event row exactly (digest covers the document).
_ROW_KEY = ["server_id", "object_name", "file_name", "file_offset", "timestamp_utc", "event_digest"]


def read_event_files(spark, path: str) -> DataFrame:
    """Read exported event-file text, one event document per line, with its source file."""
    return spark.read.text(path).select(
        F.col("value").alias("event_data"),
        F.col("_metadata.file_path").alias("file_name"),
    )


def shred_events(
    raw: DataFrame, names: tuple[str, ...] | None = None, keep_text: bool = False, schema: str = X.EVENT_SCHEMA
) -> DataFrame:
    """Parse each event row once (U+0003 replaced first).

    Keeps the raw key columns, a digest of the raw document, the parsed
    struct ``ev`` and a flag ``parsed_ok`` (document parses, root ``event``).
    With ``names``, only rows of those event kinds are parsed; ``keep_text``
    keeps the cleaned document as ``event_text``; ``schema`` may name fewer
    fields when a job needs only the header (the whole document is still
    checked for well-formedness).
    """
    if names is not None:
        raw = raw.filter(F.col("object_name").isin(*names))
    cleaned = X.clean_event_text(F.col("event_data"))
    out = raw.select(
        "server_id", "object_name", "file_name", "file_offset", "timestamp_utc",
        F.md5(F.coalesce(F.col("event_data"), F.lit(""))).alias("event_digest"),
        F.col("event_data").isNull().alias("_null_doc"),
        cleaned.alias("_clean"),
    )
    out = X.parse_once(out, F.col("_clean"), schema, X.XML_OPTIONS, "ev")
    out = out.withColumn("parsed_ok", ~F.col("_null_doc") & X.parse_ok(F.col("_clean"), F.col("ev")))
    if keep_text:
        out = out.withColumnRenamed("_clean", "event_text").drop("_null_doc")
    else:
        out = out.drop("_clean", "_null_doc")
    if names is not None:
        out = out.withColumn("parsed_ok", F.col("parsed_ok") & F.col("ev._name").isin(*names))
    return out


def quarantine(shredded: DataFrame) -> DataFrame:
    """Rows whose document does not parse, with server, file and offset."""
    return shredded.filter(~F.col("parsed_ok")).select(
        "server_id", "file_name", "file_offset", "object_name", "timestamp_utc"
    ).dropDuplicates()


def distinct_events(shredded: DataFrame, columns: list[Column], lateness: str | None = None) -> DataFrame:
    """Parsed events, exact repeated rows once, projected to ``columns``.

    On a stream, ``lateness`` sets a watermark on ``event_ts`` (one of the
    columns), and keys of events older than that are forgotten.
    """
    rows = shredded.filter(F.col("parsed_ok")).select(*_ROW_KEY, *columns)
    if lateness is None:
        rows = rows.dropDuplicates(_ROW_KEY)
    else:
        rows = rows.filter("event_ts is not null").withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(_ROW_KEY)
    return rows.drop("event_digest", "timestamp_utc", "object_name")


def _ev(field: str) -> Column:
    return F.col("ev")[field]


def event_ts() -> Column:
    return X.event_timestamp(_ev("_timestamp")).alias("event_ts")


def _data(name: str) -> Column:
    return X.entry_value(_ev("data"), name)


def _action(name: str) -> Column:
    return X.entry_value(_ev("action"), name)


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def shredded_event_rows(shredded: DataFrame) -> DataFrame:
    """Typed header fields and name-value maps of every parsable event."""
    return distinct_events(
        shredded,
        [
            _ev("_name").alias("event_name"),
            event_ts(),
            X.first_value_map(F.coalesce(_ev("data"), F.array())).alias("data"),
            X.first_value_map(F.coalesce(_ev("data"), F.array()), "text", skip_null_values=True).alias("data_text"),
            X.first_value_map(F.coalesce(_ev("action"), F.array())).alias("actions"),
        ],
    ).select("server_id", "file_name", "file_offset", "event_name", "event_ts", "data", "data_text", "actions")


# --------------------------------------------------------------------------
# Errors
# --------------------------------------------------------------------------

def error_events(raw: DataFrame) -> DataFrame:
    """One typed row per distinct parsable error event (see :func:`typed_errors`)."""
    return typed_errors(shred_events(raw, (ERROR_EVENT,)))


def typed_errors(shredded: DataFrame, lateness: str | None = None) -> DataFrame:
    """One typed row per distinct parsed error event; a stream needs the ``lateness`` of repeats.

    The activity id splits into a GUID (lower case) and a sequence number;
    the first frame of the T-SQL stack gives the handle and offsets.
    """
    activity = _action("attach_activity_id")
    stack = _action("tsql_stack")
    frame = X.first_tag(stack, "frame")
    has_frame = F.length(frame) > 0
    return distinct_events(
        shredded,
        [
            event_ts(),
            X.as_long(_data("error_number")).alias("error_number"),
            X.as_long(_data("severity")).alias("severity"),
            X.as_long(_data("state")).alias("state"),
            _data("message").alias("message"),
            X.entry_text(_ev("data"), "category").alias("category"),
            X.entry_text(_ev("data"), "destination").alias("destination"),
            _action("username").alias("username"),
            _action("client_app_name").alias("client_app_name"),
            _action("client_hostname").alias("client_hostname"),
            X.as_long(_action("database_id")).alias("database_id"),
            _action("sql_text").alias("sql_text"),
            F.lower(F.substring(activity, 1, 36)).alias("activity_guid"),
            X.as_long(F.substring(activity, 38, 40)).alias("activity_sequence"),
            F.when(has_frame, X.attribute(frame, "handle")).alias("frame_handle"),
            F.when(has_frame, X.as_long(X.attribute(frame, "offsetStart"))).alias("frame_offset_start"),
            F.when(has_frame, X.as_long(X.attribute(frame, "offsetEnd"))).alias("frame_offset_end"),
        ],
        lateness,
    )


ERROR_EVENT_COLUMNS = [
    "server_id", "file_name", "file_offset", "event_ts", "error_number", "severity", "state",
    "message", "category", "destination", "username", "client_app_name", "client_hostname",
    "database_id", "sql_text", "activity_guid", "activity_sequence", "frame_handle",
    "frame_offset_start", "frame_offset_end",
]

# Informational error numbers the error capture ignores.
NOISE_ERRORS = (
    2528, 3014, 4035, 5701, 5703, 8153, 22803, 18265, 14205, 14213, 14214, 14215, 14216,
    14549, 14558, 14559, 14560, 14561, 14562, 14563, 14564, 14565, 14566, 14567, 14568,
    14569, 14570, 14635, 14638, 951, 3211, 9104,
)

USER_ERROR_BASE = 50000


def filter_error_noise(errors: DataFrame, ignore: tuple[int, ...] = NOISE_ERRORS) -> DataFrame:
    """Drop informational error numbers and user-defined ones (above 50000)."""
    n = F.col("error_number")
    return errors.filter(n.isNotNull() & (n <= USER_ERROR_BASE) & ~n.isin(*ignore))


def below_user_errors(errors: DataFrame) -> DataFrame:
    """System errors: number below 50000, a NULL number counting as 0."""
    return errors.filter(F.coalesce(F.col("error_number"), F.lit(0)) < USER_ERROR_BASE)


STATEMENT_LIMIT = 4000


def enrich_errors(errors: DataFrame, sql_texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the failing statement, database name and object id to each error.

    Unmatched errors keep NULLs. The statement is cut from the batch by the
    first frame's byte offsets (NULL start = 0, NULL or non-positive end = to
    the end) and limited to 4000 characters.
    """
    texts = distinct_texts(sql_texts).select(
        "server_id", F.col("sql_handle").alias("frame_handle"), F.col("text").alias("_text"),
        F.col("objectid").alias("_objectid"),
    )
    end = F.col("frame_offset_end")
    statement = T.utf16_slice(F.col("_text"), F.col("frame_offset_start"), F.when(end > 0, end), STATEMENT_LIMIT)
    return (
        errors.join(texts, ["server_id", "frame_handle"], "left")
        .join(database_names(catalog), ["server_id", "database_id"], "left")
        .withColumn("statement", statement)
        .withColumn("object_id", F.abs(F.col("_objectid")))
        .drop("_text", "_objectid")
    )


def error_summary(enriched: DataFrame) -> DataFrame:
    """Which errors happen most, where, and since when.

    System errors grouped by server, database, object, number, message and
    application, with count, first and last time and the smallest and largest
    sample of statement, batch, host and user.
    """
    keys = ["server_id", "database_id", "object_id", "error_number", "message", "client_app_name"]
    samples = []
    for c in ("statement", "sql_text", "client_hostname", "username"):
        samples += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return below_user_errors(enriched).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        *samples,
    )


def error_timeline(
    errors: DataFrame,
    exclude_numbers: tuple[int, ...] = (),
    exclude_apps: tuple[str, ...] = (),
) -> DataFrame:
    """System errors in time order per server, numbered from 1."""
    out = below_user_errors(errors)
    if exclude_numbers:
        out = out.filter(~F.coalesce(F.col("error_number").isin(*exclude_numbers), F.lit(False)))
    if exclude_apps:
        out = out.filter(~F.coalesce(F.col("client_app_name").isin(*exclude_apps), F.lit(False)))
    out = numbered(
        out,
        ["server_id"],
        [F.col("event_ts").asc_nulls_first(), F.col("file_name").asc_nulls_first(), F.col("file_offset").asc_nulls_first()],
        time_bucket(F.col("event_ts")),
    )
    return out.select(
        "server_id", "seq", "event_ts", "error_number", "severity", "message", "database_id",
        "client_app_name", "client_hostname", "username",
    )


def error_overview(errors: DataFrame) -> DataFrame:
    """Total error events and the earliest one per server."""
    return errors.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("error_count"), F.min("event_ts").alias("first_error_ts")
    )


def error_hosts_approx(errors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (server, client host) pairs per error number."""
    pair = F.when(F.col("client_hostname").isNotNull(), F.struct("server_id", "client_hostname"))
    return errors.groupBy("error_number").agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("approx_hosts"),
        F.count(F.lit(1)).alias("error_count"),
    )


# --------------------------------------------------------------------------
# Event counts
# --------------------------------------------------------------------------

def hourly_event_counts(raw: DataFrame) -> DataFrame:
    """Per server and hour: errors, completed statements and deadlocks captured."""
    events = distinct_events(shred_events(raw, schema=_HEADER_SCHEMA), [_ev("_name").alias("event_name"), event_ts()])
    name = F.col("event_name")
    return (
        events.withColumn("hour_start", F.date_trunc("hour", "event_ts"))
        .groupBy("server_id", "hour_start")
        .agg(
            F.count_if(name == ERROR_EVENT).alias("errors"),
            F.count_if(name.isin(*STATEMENT_EVENTS)).alias("statements"),
            F.count_if(name == DEADLOCK_EVENT).alias("deadlocks"),
        )
    )


# --------------------------------------------------------------------------
# Completed statements
# --------------------------------------------------------------------------

def _bool_text(col: Column) -> Column:
    v = F.lower(F.trim(col))
    return F.when(v == "true", True).when(v == "false", False)


def statement_events(raw: DataFrame) -> DataFrame:
    """One typed row per completed statement, call or batch, fields read by name."""
    return typed_statements(shred_events(raw, STATEMENT_EVENTS))


def typed_statements(shredded: DataFrame) -> DataFrame:
    """One typed row per distinct parsed statement event."""
    name = _ev("_name")
    obj = _data("object_name")
    return distinct_events(
        shredded,
        [
            event_ts(),
            name.alias("event_name"),
            X.as_long(_data("duration")).alias("duration_us"),
            X.as_long(_data("cpu_time")).alias("cpu_time_us"),
            X.as_long(_data("logical_reads")).alias("logical_reads"),
            X.as_long(_data("physical_reads")).alias("physical_reads"),
            X.as_long(_data("writes")).alias("writes"),
            X.as_long(_data("row_count")).alias("row_count"),
            F.when(obj != "", obj).alias("object_name_"),
            F.when(name == "sql_batch_completed", _data("batch_text")).otherwise(_data("statement")).alias("statement"),
            _action("server_principal_name").alias("login_name"),
            _action("database_name").alias("database_name"),
            X.as_long(_action("database_id")).alias("database_id"),
            _action("client_hostname").alias("client_hostname"),
            _action("client_app_name").alias("client_app_name"),
            X.as_long(_action("session_id")).alias("session_id"),
            _bool_text(_action("is_system")).alias("is_system"),
        ],
    ).withColumnRenamed("object_name_", "object_name")


STATEMENT_EVENT_COLUMNS = [
    "server_id", "file_name", "file_offset", "event_ts", "event_name", "duration_us", "cpu_time_us",
    "logical_reads", "physical_reads", "writes", "row_count", "object_name", "statement", "login_name",
    "database_name", "database_id", "client_hostname", "client_app_name", "session_id", "is_system",
]


def filter_statement_events(statements: DataFrame) -> DataFrame:
    """The duration capture filter: user databases, non-system, positive duration."""
    return statements.filter(
        (F.col("database_id") > 4) & (F.col("is_system") == F.lit(False)) & (F.col("duration_us") > 0)
    )


def duration_by_object(statements: DataFrame) -> DataFrame:
    """Per server and object: first/last execution, min/max/avg duration, count."""
    return statements.groupBy("server_id", "object_name").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.min("duration_us").alias("min_duration_us"),
        F.max("duration_us").alias("max_duration_us"),
        F.sum("duration_us").alias("_sum"),
        F.count(F.lit(1)).alias("executions"),
    ).withColumn("avg_duration_us", F.expr("_sum div executions")).select(
        "server_id", "object_name", "first_ts", "last_ts", "min_duration_us", "max_duration_us",
        "avg_duration_us", "executions",
    )


def duration_quantiles(statements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile durations per server and event kind."""
    q = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    return (
        statements.filter(F.col("duration_us").isNotNull())
        .groupBy("server_id", "event_name")
        .agg(F.count(F.lit(1)).alias("executions"), q.alias("_q"))
        .select(
            "server_id", "event_name", "executions",
            F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p95_us"), F.col("_q")[2].alias("p99_us"),
        )
    )


# --------------------------------------------------------------------------
# Deadlocks
# --------------------------------------------------------------------------

_LOCK = "STRUCT<_objectname: STRING, _indexname: STRING>"
DEADLOCK_SCHEMA = (
    "`victim-list` STRUCT<victimProcess: ARRAY<STRUCT<_id: STRING>>>, "
    "`process-list` STRUCT<process: ARRAY<STRUCT<"
    "_id: STRING, _spid: STRING, _clientapp: STRING, _hostname: STRING, _loginname: STRING, "
    "_transactionname: STRING, _lasttranstarted: STRING, _currentdb: STRING, _waittime: STRING, "
    "executionStack: STRUCT<frame: ARRAY<STRUCT<_procname: STRING, _line: STRING, _stmtstart: STRING, "
    "_stmtend: STRING, _sqlhandle: STRING>>>>>>, "
    f"`resource-list` STRUCT<pagelock: ARRAY<{_LOCK}>, keylock: ARRAY<{_LOCK}>>"
)


def deadlock_times(raw: DataFrame) -> DataFrame:
    """Key and time of every distinct deadlock event, without its document."""
    shredded = shred_events(raw, (DEADLOCK_EVENT,), schema=_HEADER_SCHEMA)
    return shredded.filter("parsed_ok").select(*_ROW_KEY, event_ts()).dropDuplicates(_ROW_KEY)


def _with_report(keys: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the parsed report of each deadlock event in ``keys``."""
    texts = raw.filter(F.col("object_name") == DEADLOCK_EVENT).select(
        "server_id", "file_name", "file_offset", F.md5(F.coalesce(F.col("event_data"), F.lit(""))).alias("event_digest"), "event_data"
    )
    # The report is cut from the original document text: a nested document
    # handed back by from_xml has its text content unescaped and may not parse.
    report = F.regexp_extract(X.clean_event_text(F.col("event_data")), r"(?s)(<deadlock[\s>].*</deadlock>)", 1)
    key = ["server_id", "file_name", "file_offset", "event_digest"]
    found = keys.join(texts, key).dropDuplicates(_ROW_KEY).drop("event_digest", "timestamp_utc", "object_name")
    found = found.withColumn("report_xml", F.when(report != "", report)).drop("event_data")
    return X.parse_once(found, F.col("report_xml"), DEADLOCK_SCHEMA, X.XML_OPTIONS, "report")


def deadlock_reports(raw: DataFrame) -> DataFrame:
    """Every distinct deadlock report, parsed."""
    reports = distinct_events(shred_events(raw, (DEADLOCK_EVENT,), keep_text=True, schema=_HEADER_SCHEMA), [event_ts(), F.col("event_text")])
    report = F.regexp_extract("event_text", r"(?s)(<deadlock[\s>].*</deadlock>)", 1)
    reports = reports.withColumn("report_xml", F.when(report != "", report)).drop("event_text")
    return X.parse_once(reports, F.col("report_xml"), DEADLOCK_SCHEMA, X.XML_OPTIONS, "report")


def latest_deadlock_reports(raw: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` deadlock reports per server, numbered from the newest.

    Events are ranked by their keys alone, which Spark already cuts down to
    ``n`` per partition before the shuffle (window group limit). Only the
    documents of those that are left are fetched and their reports parsed.
    """
    w = Window.partitionBy("server_id").orderBy(
        F.col("event_ts").desc_nulls_last(), F.col("file_name").desc_nulls_last(), F.col("file_offset").desc_nulls_last()
    )
    top = deadlock_times(raw).withColumn("deadlock_no", F.row_number().over(w).cast("bigint")).filter(F.col("deadlock_no") <= n)
    return _with_report(top, raw)


def latest_deadlocks(raw: DataFrame, n: int = 50) -> DataFrame:
    """Newest deadlock reports per server with process and victim counts."""
    top = latest_deadlock_reports(raw, n)
    return top.select(
        "server_id", "deadlock_no", "event_ts", "file_name", "file_offset",
        F.coalesce(F.size(F.col("report")["process-list"]["process"]), F.lit(0)).cast("bigint").alias("process_count"),
        F.coalesce(F.size(F.col("report")["victim-list"]["victimProcess"]), F.lit(0)).cast("bigint").alias("victim_count"),
    )


def deadlock_frames(reports: DataFrame) -> DataFrame:
    """One row per stack frame of each deadlock process.

    ``is_victim`` holds for every process listed as a victim; the report's
    first page lock and first key lock name the objects involved.
    """
    r = F.col("report")
    victims = F.transform(F.coalesce(r["victim-list"]["victimProcess"], F.array()), lambda v: v["_id"])
    first_page = F.try_element_at(r["resource-list"]["pagelock"], F.lit(1))
    first_key = F.try_element_at(r["resource-list"]["keylock"], F.lit(1))
    procs = reports.select(
        "server_id", "deadlock_no", "event_ts",
        victims.alias("_victims"),
        first_page["_objectname"].alias("pagelock_object"),
        first_key["_objectname"].alias("keylock_object"),
        first_key["_indexname"].alias("keylock_index"),
        F.explode(r["process-list"]["process"]).alias("p"),
    )
    frames = procs.select("*", F.posexplode(F.col("p")["executionStack"]["frame"]).alias("_pos", "f"))
    p, f = F.col("p"), F.col("f")
    return frames.select(
        "server_id", "deadlock_no", "event_ts",
        p["_id"].alias("process_id"),
        X.as_long(p["_spid"]).alias("spid"),
        p["_clientapp"].alias("clientapp"),
        p["_hostname"].alias("hostname"),
        p["_loginname"].alias("loginname"),
        p["_transactionname"].alias("transactionname"),
        F.try_to_timestamp(p["_lasttranstarted"]).alias("lasttranstarted"),
        X.as_long(p["_currentdb"]).alias("currentdb"),
        F.coalesce(F.array_contains(F.col("_victims"), p["_id"]), F.lit(False)).alias("is_victim"),
        (F.col("_pos") + 1).cast("bigint").alias("frame_no"),
        f["_procname"].alias("procname"),
        X.as_long(f["_line"]).alias("line"),
        X.as_long(f["_stmtstart"]).alias("stmtstart"),
        X.as_long(f["_stmtend"]).alias("stmtend"),
        f["_sqlhandle"].alias("sqlhandle"),
        "pagelock_object", "keylock_object", "keylock_index",
    )


def deadlock_summary(frames: DataFrame, sql_texts: DataFrame, catalog: DataFrame, deadlock_no: int | None = None) -> DataFrame:
    """Deadlock frames with statement, database, object, agent job and victim flag.

    Frames without text stay. With ``deadlock_no``, only that deadlock.
    """
    if deadlock_no is not None:
        frames = frames.filter(F.col("deadlock_no") == deadlock_no)
    texts = distinct_texts(sql_texts).select(
        "server_id", F.col("sql_handle").alias("sqlhandle"), F.col("text").alias("_text"),
        F.col("dbid").alias("_dbid"), F.col("objectid").alias("_objectid"), F.lit(True).alias("_has_text"),
    )
    end = F.col("stmtend")
    joined = frames.join(texts, ["server_id", "sqlhandle"], "left")
    statement = T.utf16_slice(F.col("_text"), F.col("stmtstart"), F.when(end != -1, end))
    out = joined.select(
        "server_id", "deadlock_no", "process_id", "frame_no", "event_ts", "spid", "is_victim", "procname",
        statement.alias("statement"),
        F.coalesce(F.col("_dbid"), F.col("currentdb")).alias("database_id"),
        F.col("_objectid").alias("object_id"),
        T.agent_job_id(F.col("clientapp")).alias("job_id"),
        T.agent_job_step(F.col("clientapp")).alias("step_id"),
        "clientapp", "hostname",
    )
    out = out.join(database_names(catalog), ["server_id", "database_id"], "left")
    return out.select(
        "server_id", "deadlock_no", "process_id", "frame_no", "event_ts", "spid", "is_victim", "procname",
        "statement", "database_id", "database_name", "object_id", "job_id", "step_id", "clientapp", "hostname",
    )


def deadlock_counts(summary: DataFrame) -> DataFrame:
    """Frames and distinct deadlocks per object and victim flag."""
    return summary.groupBy("server_id", "database_id", "object_id", "is_victim").agg(
        F.count(F.lit(1)).alias("frame_count"),
        F.countDistinct("deadlock_no").alias("deadlock_count"),
    )
