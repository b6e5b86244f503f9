"""Health, pressure, ring-buffer and workload jobs over a telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import health as H
from fleetwatch.operators import pressure as P
from fleetwatch.operators import ring as G
from fleetwatch.operators import workload as W
from fleetwatch.sources.tables import Tables


def server_uptime(spark: SparkSession, base: str) -> DataFrame:
    return H.server_uptime(Tables(spark, base).server_samples)


def server_profile(spark: SparkSession, base: str) -> DataFrame:
    return H.server_profile(Tables(spark, base).server_samples)


def check_firmware(spark: SparkSession, base: str) -> DataFrame:
    return H.check_firmware(Tables(spark, base).server_samples)


def check_locked_pages(spark: SparkSession, base: str) -> DataFrame:
    return H.check_locked_pages(Tables(spark, base).server_samples)


def check_maxdop(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.check_maxdop(t.server_samples, t.config_samples)


def check_numa_affinity(spark: SparkSession, base: str) -> DataFrame:
    return H.check_numa_affinity(Tables(spark, base).server_samples)


def recommend_max_memory(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.recommend_max_memory(t.server_samples, t.config_samples)


def check_memory_settings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.check_memory_settings(t.server_samples, t.config_samples)


def memory_summary(spark: SparkSession, base: str) -> DataFrame:
    return H.memory_summary(Tables(spark, base).server_samples)


def processor_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.processor_summary(t.server_samples, t.config_samples)


def memory_clerks(spark: SparkSession, base: str) -> DataFrame:
    return H.memory_clerks(Tables(spark, base).server_samples)


def configuration_listing(spark: SparkSession, base: str) -> DataFrame:
    return H.configuration_listing(Tables(spark, base).config_samples)


def database_scope(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    return H.database_scope(Tables(spark, base).database_catalog, ids)


def database_sizes(spark: SparkSession, base: str) -> DataFrame:
    return H.database_sizes(Tables(spark, base).database_catalog)


def database_files(spark: SparkSession, base: str) -> DataFrame:
    return H.database_files(Tables(spark, base).database_catalog)


def disk_space(spark: SparkSession, base: str) -> DataFrame:
    return H.disk_space(Tables(spark, base).database_catalog)


def backups_since_full(spark: SparkSession, base: str) -> DataFrame:
    return H.backups_since_full(Tables(spark, base).database_catalog)


def ha_status(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.ha_status(t.server_samples, t.database_catalog, t.server_inventory)


def resource_pools(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.resource_pools(t.server_samples, t.server_inventory)


def feature_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.feature_usage(t.database_catalog, t.server_inventory)


def health_findings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    servers, config = t.server_samples, t.config_samples
    return H.health_findings(
        H.check_maxdop(servers, config),
        H.check_numa_affinity(servers),
        H.recommend_max_memory(servers, config),
        H.check_memory_settings(servers, config),
        H.check_locked_pages(servers),
        H.check_firmware(servers),
        G.cpu_slices(t.ring_records, servers),
    )


def memory_grants(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.memory_grants(t.request_samples, t.waiting_samples)


def resource_semaphores(spark: SparkSession, base: str, semaphore_id: int = 0, pool_id: int = 2) -> DataFrame:
    return P.resource_semaphores(Tables(spark, base).server_samples, semaphore_id, pool_id)


def thread_usage(spark: SparkSession, base: str) -> DataFrame:
    return P.thread_usage(Tables(spark, base).server_samples)


def threadpool_waits(spark: SparkSession, base: str) -> DataFrame:
    return P.threadpool_waits(Tables(spark, base).waiting_samples)


def cpu_requests(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.cpu_requests(t.request_samples, t.session_samples)


def admin_connection_use(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.admin_connection_use(t.server_samples, t.config_samples, t.session_samples)


def pressure_report(spark: SparkSession, base: str, mode: str = "both") -> DataFrame:
    t = Tables(spark, base)
    return P.pressure_report(t.server_samples, t.request_samples, t.waiting_samples, t.session_samples, t.config_samples, mode)


def cpu_utilization_history(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return G.cpu_utilization_history(t.ring_records, t.server_samples)


def cpu_latest(spark: SparkSession, base: str) -> DataFrame:
    return G.cpu_latest(Tables(spark, base).ring_records)


def cpu_slices(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return G.cpu_slices(t.ring_records, t.server_samples)


def memory_notifications(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return G.memory_notifications(t.ring_records, t.server_samples)


def oom_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return G.oom_events(t.ring_records, t.server_samples)


def module_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return W.module_stats(t.cache_stats, t.database_catalog)


def query_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return W.query_stats(t.cache_stats, t.sql_texts)


def top_statements_by_cpu(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return W.top_statements_by_cpu(Tables(spark, base).cache_stats, k)


def skewed_lookup(spark: SparkSession, base: str, value: str | None = "CXPACKET") -> DataFrame:
    return W.skewed_lookup(Tables(spark, base).request_samples, value)


def invoice_line_profit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return W.invoice_line_profit(t.orders, t.lineitem)


def memory_node_distribution(spark: SparkSession, base: str) -> DataFrame:
    return H.memory_node_distribution(Tables(spark, base).server_samples)


def processor_affinity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return H.processor_affinity(t.server_samples, t.config_samples)
