"""Schema-change audit from the DDL notification queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import xml as X
from fleetwatch.functions.asof import asof_lookup

# The audited DDL event kinds: create, alter and drop of functions, indexes,
# procedures, tables, triggers and views.
AUDITED_KINDS = (
    "CREATE_FUNCTION", "ALTER_FUNCTION", "DROP_FUNCTION",
    "CREATE_INDEX", "ALTER_INDEX", "DROP_INDEX",
    "CREATE_PROCEDURE", "ALTER_PROCEDURE", "DROP_PROCEDURE",
    "CREATE_TABLE", "ALTER_TABLE", "DROP_TABLE",
    "CREATE_TRIGGER", "ALTER_TRIGGER", "DROP_TRIGGER",
    "CREATE_VIEW", "ALTER_VIEW", "DROP_VIEW",
)

_BODY_SCHEMA = (
    "EventType STRING, PostTime STRING, SPID STRING, LoginName STRING, DatabaseName STRING, "
    "SchemaName STRING, ObjectName STRING, ObjectType STRING, _corrupt_record STRING"
)
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

AUDIT_COLUMNS = [
    "server_id", "queue_order", "post_time", "event_type", "login_name", "database_name", "schema_name",
    "object_name", "object_type", "spid", "host_name", "event_xml",
]


def parse_ddl_messages(messages: DataFrame) -> DataFrame:
    """Audited DDL events of the queue: parsable bodies of the 18 create/alter/drop kinds.

    End-dialog messages (NULL body) and bodies that do not parse with root
    ``EVENT_INSTANCE`` are skipped. Missing elements are NULL.
    """
    m = messages.filter(F.col("message_body").isNotNull())
    m = X.parse_once(m, F.col("message_body"), _BODY_SCHEMA, _OPTS, "b")
    ok = F.col("b").isNotNull() & F.col("b._corrupt_record").isNull() & F.col("message_body").rlike(r"^\s*(<\?xml[^>]*\?>\s*)?<EVENT_INSTANCE[\s>]")
    m = m.filter(ok & F.col("b.EventType").isin(*AUDITED_KINDS))
    return m.select(
        "server_id", "queue_order", "received_at", "message_sequence_number",
        F.try_to_timestamp(F.col("b.PostTime")).alias("post_time"),
        F.col("b.EventType").alias("event_type"),
        F.col("b.LoginName").alias("login_name"),
        F.col("b.DatabaseName").alias("database_name"),
        F.col("b.SchemaName").alias("schema_name"),
        F.col("b.ObjectName").alias("object_name"),
        F.col("b.ObjectType").alias("object_type"),
        F.col("b.SPID").try_cast("bigint").alias("spid"),
        F.col("message_body").alias("event_xml"),
    )


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per server and queue order: the earliest received delivery."""
    cols = [c for c in events.columns if c not in ("server_id", "queue_order")]
    key = F.struct("received_at", "message_sequence_number", "event_xml")
    return events.groupBy("server_id", "queue_order").agg(F.min_by(F.struct(*cols), key).alias("e")).select(
        "server_id", "queue_order", "e.*"
    )


def with_client_host(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the issuing session's host: its latest session sample at or before the event.

    Session samples are first cut down to the sessions that issued DDL (a
    semi join with the few audited events), so the as-of lookup never
    shuffles the whole session table.
    """
    issuers = events.select("server_id", "spid").where(F.col("spid").isNotNull()).distinct()
    s = (
        sessions.select("server_id", F.col("session_id").alias("spid"), F.col("snapshot_ts").alias("_ts"), "host_name")
        .join(issuers, ["server_id", "spid"], "left_semi")
        .dropDuplicates(["server_id", "spid", "_ts"])
    )
    return asof_lookup(events, s, ["server_id", "spid"], "post_time", "_ts", ["host_name"])


def ddl_audit(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Audit rows for schema changes, with the client host of the issuing session, newest first."""
    events = first_delivery(parse_ddl_messages(messages))
    return with_client_host(events, sessions).select(*AUDIT_COLUMNS)
