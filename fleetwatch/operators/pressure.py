"""Memory and CPU pressure: grants, semaphores, threads, thread-pool waits, CPU-heavy requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.common import K, distinct_requests, isolation_name, server_snapshots, with_settings

S = K + ["session_id"]


def memory_grants(requests: DataFrame, waits: DataFrame) -> DataFrame:
    """Query memory grants in MB with queue position and workers, plus the session's longest wait."""
    r = distinct_requests(requests).filter(F.col("memory_grant").isNotNull())
    g = F.col("memory_grant")
    grants = r.select(
        *S, "request_id",
        g["request_time"].alias("request_time"), g["grant_time"].alias("grant_time"),
        (g["requested_memory_kb"] / 1024.0).alias("requested_mb"),
        (g["granted_memory_kb"] / 1024.0).alias("granted_mb"),
        (g["ideal_memory_kb"] / 1024.0).alias("ideal_mb"),
        (g["required_memory_kb"] / 1024.0).alias("required_mb"),
        (g["used_memory_kb"] / 1024.0).alias("used_mb"),
        (g["max_used_memory_kb"] / 1024.0).alias("max_used_mb"),
        g["queue_id"].alias("queue_id"), g["wait_order"].alias("wait_order"),
        g["is_next_candidate"].alias("is_next_candidate"), g["dop"].alias("dop"), g["query_cost"].alias("query_cost"),
    )
    # Longest wait per session; ties go to the smallest wait type.
    longest = waits.filter(F.col("session_id").isNotNull()).groupBy(*S).agg(F.max("wait_duration_ms").alias("_d"))
    firsts = (
        waits.filter(F.col("session_id").isNotNull())
        .join(longest, S)
        .filter(F.col("wait_duration_ms") == F.col("_d"))
        .groupBy(*S)
        .agg(F.min("wait_type").alias("wait_type"), F.first("_d").alias("wait_duration_ms"))
    )
    return grants.join(firsts, S, "left")


def resource_semaphores(servers: DataFrame, semaphore_id: int = 0, pool_id: int = 2) -> DataFrame:
    """Grant pool sizes in MB with grantee, waiter, timeout and forced-grant counts."""
    s = server_snapshots(servers).select(*K, F.explode("semaphores").alias("m"))
    m = s.filter((F.col("m.resource_semaphore_id") == semaphore_id) & (F.col("m.pool_id") == pool_id))
    return m.select(
        *K,
        (F.col("m.target_memory_kb") / 1024.0).alias("target_mb"),
        (F.col("m.max_target_memory_kb") / 1024.0).alias("max_target_mb"),
        (F.col("m.total_memory_kb") / 1024.0).alias("total_mb"),
        (F.col("m.available_memory_kb") / 1024.0).alias("available_mb"),
        (F.col("m.granted_memory_kb") / 1024.0).alias("granted_mb"),
        (F.col("m.used_memory_kb") / 1024.0).alias("used_mb"),
        F.col("m.grantee_count").alias("grantee_count"),
        F.col("m.waiter_count").alias("waiter_count"),
        F.col("m.timeout_error_count").alias("timeout_error_count"),
        F.col("m.forced_grant_count").alias("forced_grant_count"),
    )


def thread_usage(servers: DataFrame) -> DataFrame:
    """Worker thread headroom per server sample over visible online schedulers."""
    s = server_snapshots(servers)
    online = F.filter(F.coalesce("schedulers", F.array()), lambda x: x["status"] == "VISIBLE ONLINE")

    def total(field: str):
        return F.aggregate(online, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x[field], F.lit(0)))

    used = total("current_workers_count")
    return s.select(
        *K,
        F.col("max_workers_count").alias("total_threads"),
        used.alias("used_threads"),
        (F.col("max_workers_count") - used).alias("available_threads"),
        total("runnable_tasks_count").alias("tasks_waiting_cpu"),
        total("work_queue_count").alias("requests_waiting_threads"),
    )


def threadpool_waits(waits: DataFrame) -> DataFrame:
    """Tasks waiting for a worker thread, longest first per snapshot."""
    w = waits.filter(F.col("wait_type") == "THREADPOOL").dropDuplicates()
    order = Window.partitionBy(*K).orderBy(F.col("wait_duration_ms").desc_nulls_last(), F.col("waiting_task_address").asc_nulls_first())
    return w.select(
        *K, F.row_number().over(order).cast("bigint").alias("pos"), "waiting_task_address", "session_id",
        "wait_duration_ms", "resource_description",
    )


def cpu_requests(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """User requests ranked by parallel workers (CPU time where unknown), with isolation label."""
    r = distinct_requests(requests).filter(F.col("session_id") >= 50)
    snap = (
        sessions.select(*S, F.exists(F.coalesce("transactions", F.array()), lambda t: t["is_snapshot"] == F.lit(False)).alias("_rcsi"))
        .groupBy(*S).agg(F.bool_or("_rcsi").alias("_rcsi"))
    )
    j = r.join(snap, S, "left")
    order = Window.partitionBy(*K).orderBy(
        F.coalesce(F.col("parallel_worker_count"), F.lit(-1)).desc(), F.col("cpu_time").desc_nulls_last(),
        F.col("session_id").asc(), F.col("request_id").asc(),
    )
    level = F.col("transaction_isolation_level")
    label = F.when((level == 2) & F.coalesce(F.col("_rcsi"), F.lit(False)), "Read Committed Snapshot").otherwise(isolation_name(level))
    return j.select(
        *K, F.row_number().over(order).cast("bigint").alias("pos"), "session_id", "request_id", "cpu_time",
        "parallel_worker_count", label.alias("isolation"),
    )


def admin_connection_use(servers: DataFrame, config: DataFrame, sessions: DataFrame) -> DataFrame:
    """Whether the remote admin connection is on, and which other session holds the admin endpoint."""
    s = server_snapshots(servers).select(*K, "collector_session_id")
    s = with_settings(s, config, {"remote admin connections": "_dac"})
    dac = sessions.filter(F.col("endpoint_id") == 1).select(*S)
    holders = (
        s.select(*K, "collector_session_id").join(dac, K)
        .filter(F.col("collector_session_id").isNull() | (F.col("session_id") != F.col("collector_session_id")))
        .groupBy(*K).agg(F.min("session_id").alias("dac_session_id"))
    )
    return s.join(holders, K, "left").select(*K, (F.col("_dac") == 1).alias("dac_enabled"), "dac_session_id")


def pressure_report(
    servers: DataFrame,
    requests: DataFrame,
    waits: DataFrame,
    sessions: DataFrame,
    config: DataFrame,
    mode: str = "both",
) -> DataFrame:
    """One row per server sample summarising memory and/or CPU pressure.

    ``mode`` is 'memory' (grants and semaphores), 'cpu' (threads, thread-pool
    waits and CPU-heavy requests) or 'both'; admin connection use is always
    included.
    """
    if mode not in ("both", "memory", "cpu"):
        raise ValueError("mode must be 'both', 'memory' or 'cpu'")
    out = admin_connection_use(servers, config, sessions)
    if mode in ("both", "memory"):
        g = memory_grants(requests, waits).groupBy(*K).agg(
            F.count(F.lit(1)).alias("grants"),
            F.count_if(F.col("grant_time").isNull()).alias("grants_waiting"),
            F.sum("granted_mb").alias("granted_mb"),
            F.sum("requested_mb").alias("requested_mb"),
        )
        sem = resource_semaphores(servers).select(*K, F.col("available_mb").alias("semaphore_available_mb"), F.col("waiter_count").alias("semaphore_waiters"))
        out = out.join(g, K, "left").join(sem, K, "left")
    if mode in ("both", "cpu"):
        t = thread_usage(servers).select(*K, "available_threads", "tasks_waiting_cpu", "requests_waiting_threads")
        tp = threadpool_waits(waits).groupBy(*K).agg(
            F.count(F.lit(1)).alias("threadpool_waits"), F.max("wait_duration_ms").alias("threadpool_max_wait_ms")
        )
        top = cpu_requests(requests, sessions).filter(F.col("pos") == 1).select(
            *K, F.col("session_id").alias("top_cpu_session_id"), F.col("cpu_time").alias("top_cpu_time")
        )
        out = out.join(t, K, "left").join(tp, K, "left").join(top, K, "left")
    return out
