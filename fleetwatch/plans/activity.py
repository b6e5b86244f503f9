"""Session, request, blocking and lock jobs over a telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import activity as A
from fleetwatch.operators import blocking as B
from fleetwatch.operators import locks as L
from fleetwatch.sources.tables import Tables, output_path, publish


def _activity(t: Tables) -> DataFrame:
    return A.session_activity(t.session_samples, t.request_samples)


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    return _activity(Tables(spark, base)).select(*A.SESSION_ACTIVITY_COLUMNS)


def top_wait_per_request(spark: SparkSession, base: str) -> DataFrame:
    return A.top_wait_per_request(Tables(spark, base).waiting_samples)


def wait_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.wait_summary(Tables(spark, base).waiting_samples)


def page_wait_resources(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.page_wait_resources(t.waiting_samples, t.database_catalog)


def tempdb_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.tempdb_usage(t.session_samples, t.request_samples)


def task_metrics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.task_metrics(t.request_samples, t.server_samples)


def historical_avg_elapsed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.historical_avg_elapsed(t.request_samples, t.cache_stats)


def transaction_log_writes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.transaction_log_writes(t.session_samples, t.database_catalog)


def statement_text(spark: SparkSession, base: str, full: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return A.statement_text(t.request_samples, t.sql_texts, full)


def session_options(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.session_options(t.session_samples, t.request_samples)


def snapshot_deltas(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.snapshot_deltas(t.request_samples, t.server_samples)


def agent_job_sessions(spark: SparkSession, base: str) -> DataFrame:
    return A.agent_job_sessions(Tables(spark, base).session_samples)


def format_activity(spark: SparkSession, base: str) -> DataFrame:
    return A.format_activity(_activity(Tables(spark, base)))


def filter_sessions(
    spark: SparkSession,
    base: str,
    include: tuple[str, object] = ("session", 0),
    exclude: tuple[str, object] = ("session", 0),
    show_own: bool = False,
    show_system: bool = False,
    sleeping: int = 1,
) -> DataFrame:
    t = Tables(spark, base)
    kept = A.filter_sessions(_activity(t), t.server_samples, include, exclude, show_own, show_system, sleeping)
    return kept.select("server_id", "snapshot_ts", "session_id", "request_id")


def filter_contains(spark: SparkSession, base: str, field: str = "program", value: str = "api") -> DataFrame:
    kept = A.filter_contains(_activity(Tables(spark, base)), field, value)
    return kept.select("server_id", "snapshot_ts", "pos", "session_id", "request_id", "start_time")


def export_report(spark: SparkSession, base: str, spreadsheet: bool = False, output: str | bool | None = None) -> DataFrame:
    """Cleaned batch text per session, written as CSV with a header.

    The CSV goes to ``output`` (default: next to the checkpoint folder;
    ``False`` skips writing); the typed rows are returned.
    """
    report = A.export_report(Tables(spark, base).session_samples, spreadsheet)
    path = output_path(spark, "export_report", output)
    if path is not None:
        publish(report, path, fmt="csv")
    return report


def open_transactions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.open_transactions(t.session_samples, t.request_samples, t.database_catalog)


def include_blockers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    selected = A.filter_sessions(_activity(t), t.server_samples)
    return B.include_blockers(selected, t.session_samples, t.request_samples)


def block_leaders(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return B.block_leaders(t.session_samples, t.request_samples)


def head_blockers(spark: SparkSession, base: str) -> DataFrame:
    return B.head_blockers(Tables(spark, base).request_samples)


def blocking_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return B.blocking_report(t.session_samples, t.request_samples)


def waiter_blocker_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return B.waiter_blocker_pairs(t.waiting_samples, t.session_samples)


def longest_wait_per_task(spark: SparkSession, base: str) -> DataFrame:
    return B.longest_wait_per_task(Tables(spark, base).waiting_samples)


def lock_summary(spark: SparkSession, base: str) -> DataFrame:
    return L.lock_summary(Tables(spark, base).lock_samples)


def blocked_resources(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.blocked_resources(t.waiting_samples, t.database_catalog)


def acquired_locks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.acquired_locks(t.lock_samples, t.database_catalog, t.database_objects)


def resolve_lock_objects(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.resolve_lock_objects(t.lock_samples, t.database_catalog, t.database_objects)


def lock_tree(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return L.lock_tree(t.lock_samples, t.database_catalog, t.database_objects)


def wait_resource_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return A.wait_resource_labels(t.waiting_samples, t.database_catalog)
