"""Ring-buffer records: CPU utilization history, memory notifications, out-of-memory events.

Each snapshot dumps the server's ring buffers; consecutive dumps overlap, so
a record is identified by server, record id (or record text) and its tick
timestamp and kept once. A record is dated from the dump's snapshot time
minus the ticks elapsed since the record was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import xml as X
from fleetwatch.operators.common import K, server_snapshots

SCHEDULER_MONITOR = "RING_BUFFER_SCHEDULER_MONITOR"
RESOURCE_MONITOR = "RING_BUFFER_RESOURCE_MONITOR"
OOM = "RING_BUFFER_OOM"

_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

_CPU_SCHEMA = (
    "_id STRING, SchedulerMonitorEvent STRUCT<SystemHealth: STRUCT<ProcessUtilization: STRING, SystemIdle: STRING>>, "
    "_corrupt_record STRING"
)
_MEMORY_RECORD = (
    "MemoryRecord STRUCT<TotalPhysicalMemory: STRING, AvailablePhysicalMemory: STRING, TotalPageFile: STRING, "
    "AvailablePageFile: STRING, AvailableVirtualAddressSpace: STRING>"
)
_RESOURCE_SCHEMA = f"_id STRING, ResourceMonitor STRUCT<Notification: STRING>, {_MEMORY_RECORD}, _corrupt_record STRING"
_OOM_SCHEMA = (
    f"_id STRING, OOM STRUCT<Action: STRING, Resources: STRING, Task: STRING, Pool: STRING>, {_MEMORY_RECORD}, "
    "_corrupt_record STRING"
)


def _parsed(ring: DataFrame, kind: str, schema: str) -> DataFrame:
    r = ring.filter(F.col("ring_buffer_type") == kind)
    r = X.parse_once(r, F.col("record"), schema, _OPTS, "x")
    ok = F.col("x").isNotNull() & F.col("x._corrupt_record").isNull() & F.col("record").rlike(r"^\s*<Record[\s>]")
    return r.filter(ok)


def _dated(records: DataFrame, servers: DataFrame) -> DataFrame:
    """Join each record to its dump's server sample and compute its event time."""
    s = server_snapshots(servers).select(*K, "ms_ticks", "total_physical_kb", "low_memory_threshold_mb")
    j = records.join(s, K)
    micros = F.unix_micros("snapshot_ts") - (F.col("ms_ticks") - F.col("timestamp")) * 1000
    return j.withColumn("event_time", F.timestamp_micros(micros))


def _long(c: Column) -> Column:
    return c.try_cast("bigint")


def cpu_records(ring: DataFrame) -> DataFrame:
    """Parsable scheduler-monitor records with their dump, record id and CPU numbers."""
    p = _parsed(ring, SCHEDULER_MONITOR, _CPU_SCHEMA).filter(F.col("x.SchedulerMonitorEvent.SystemHealth").isNotNull())
    health = F.col("x.SchedulerMonitorEvent.SystemHealth")
    return p.select(
        *K, "timestamp",
        _long(F.col("x._id")).alias("record_id"),
        _long(health["ProcessUtilization"]).alias("sql_cpu"),
        _long(health["SystemIdle"]).alias("idle"),
    )


def _other(idle: Column, sql: Column) -> Column:
    return F.greatest(F.lit(100) - idle - sql, F.lit(0))


def cpu_utilization_history(ring: DataFrame, servers: DataFrame) -> DataFrame:
    """One dated row per distinct CPU utilization record (earliest dump wins)."""
    dated = _dated(cpu_records(ring), servers)
    one = dated.groupBy("server_id", "record_id", "timestamp").agg(
        F.min_by(F.struct("event_time", "sql_cpu", "idle"), "snapshot_ts").alias("r")
    )
    return one.select(
        "server_id", "record_id", "timestamp", "r.event_time", "r.sql_cpu", "r.idle",
        _other(F.col("r.idle"), F.col("r.sql_cpu")).alias("other_cpu"),
    )


def cpu_latest(ring: DataFrame) -> DataFrame:
    """Newest CPU record per dump: database CPU and total CPU (100 - idle)."""
    recs = cpu_records(ring)
    top = recs.groupBy(*K).agg(
        F.max_by(F.struct("record_id", "sql_cpu", "idle"), F.struct("record_id", "timestamp")).alias("r")
    )
    return top.select(*K, "r.record_id", "r.sql_cpu", (F.lit(100) - F.col("r.idle")).alias("total_cpu"))


SLICE_MINUTES = 10
SLICES = 12


def cpu_slices(ring: DataFrame, servers: DataFrame) -> DataFrame:
    """Twelve 10-minute CPU averages over the two hours before each dump, with an alert level.

    Slice m holds records aged at least m-10 and below m minutes. Every dump
    with a record gets all twelve slices; empty ones have NULL averages.
    """
    s = server_snapshots(servers).select(*K, "ms_ticks")
    recs = cpu_records(ring).join(s, K)
    age = (F.col("ms_ticks") - F.col("timestamp")) / 60000.0
    bucketed = recs.withColumn("_age", age).filter((F.col("_age") >= 0) & (F.col("_age") < SLICE_MINUTES * SLICES))
    per_slice = bucketed.groupBy(
        *K, ((F.floor(F.col("_age") / SLICE_MINUTES) + 1) * SLICE_MINUTES).cast("bigint").alias("slice_minutes")
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("sql_cpu").alias("_sql"),
        F.avg("idle").alias("_idle"),
    )
    grid = recs.select(*K).distinct().select(
        *K, F.explode(F.sequence(F.lit(SLICE_MINUTES).cast("bigint"), F.lit(SLICE_MINUTES * SLICES).cast("bigint"), F.lit(SLICE_MINUTES).cast("bigint"))).alias("slice_minutes")
    )
    j = grid.join(per_slice, K + ["slice_minutes"], "left")
    sql = F.col("_sql").cast("bigint")
    idle = F.col("_idle").cast("bigint")
    return j.select(
        *K, "slice_minutes",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        sql.alias("avg_sql_cpu"), idle.alias("avg_idle"),
        F.coalesce(_other(idle, sql), F.lit(0)).cast("bigint").alias("avg_other"),
        F.when(idle < 10, 90).when(idle < 30, 70).cast("bigint").alias("alert_level"),
    )


def _mb(c: Column) -> Column:
    return F.floor(c.try_cast("bigint") / 1024).cast("bigint")


def memory_notifications(ring: DataFrame, servers: DataFrame) -> DataFrame:
    """Resource monitor notifications with memory sizes and low/high thresholds."""
    p = _parsed(ring, RESOURCE_MONITOR, _RESOURCE_SCHEMA)
    dated = _dated(p, servers)
    low = F.coalesce(
        F.col("low_memory_threshold_mb"),
        F.when(F.expr("total_physical_kb div 1024") <= 4096, F.lit(32)).otherwise(F.lit(64)),
    ).cast("bigint")
    m = F.col("x.MemoryRecord")
    rows = dated.select(
        "server_id", "timestamp", "record", "snapshot_ts", "event_time",
        F.col("x.ResourceMonitor.Notification").alias("notification"),
        _mb(m["TotalPhysicalMemory"]).alias("total_physical_mb"),
        _mb(m["AvailablePhysicalMemory"]).alias("available_physical_mb"),
        _mb(m["TotalPageFile"]).alias("total_page_file_mb"),
        _mb(m["AvailablePageFile"]).alias("available_page_file_mb"),
        _mb(m["AvailableVirtualAddressSpace"]).alias("available_virtual_mb"),
        low.alias("low_threshold_mb"),
        (low * 3).alias("high_threshold_mb"),
    )
    cols = [c for c in rows.columns if c not in ("server_id", "timestamp", "record", "snapshot_ts")]
    one = rows.groupBy("server_id", "timestamp", "record").agg(F.min_by(F.struct(*cols), "snapshot_ts").alias("r"))
    return one.select("server_id", "timestamp", *[F.col(f"r.{c}").alias(c) for c in cols])


def oom_events(ring: DataFrame, servers: DataFrame) -> DataFrame:
    """Out-of-memory records with action, resources, task, pool and available memory."""
    p = _parsed(ring, OOM, _OOM_SCHEMA)
    dated = _dated(p, servers)
    o = F.col("x.OOM")
    rows = dated.select(
        "server_id", "timestamp", "record", "snapshot_ts", "event_time",
        o["Action"].alias("action"), _long(o["Resources"]).alias("resources"), o["Task"].alias("task"),
        _long(o["Pool"]).alias("pool_id"),
        _mb(F.col("x.MemoryRecord.AvailablePhysicalMemory")).alias("available_physical_mb"),
    )
    cols = ["event_time", "action", "resources", "task", "pool_id", "available_physical_mb"]
    one = rows.groupBy("server_id", "timestamp", "record").agg(F.min_by(F.struct(*cols), "snapshot_ts").alias("r"))
    return one.select("server_id", "timestamp", *[F.col(f"r.{c}").alias(c) for c in cols])
