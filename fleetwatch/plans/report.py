"""Composed report jobs and snapshot ingest over a telemetry folder."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import activity as A
from fleetwatch.operators import report as RP
from fleetwatch.sources.schemas import SNAPSHOT_TABLES
from fleetwatch.sources.tables import Tables, output_path, replace_date_partitions, report_ddl, state_dir


def _report(t: Tables, options: RP.ReportOptions | None) -> DataFrame:
    return RP.activity_report(
        t.session_samples, t.request_samples, t.waiting_samples, t.lock_samples, t.server_samples,
        t.sql_texts, t.database_catalog, t.cache_stats, options, t.database_objects,
    )


def activity_report(spark: SparkSession, base: str, options: RP.ReportOptions | None = None) -> DataFrame:
    """The full activity report; by default with everything that its options offer."""
    o = options or RP.ReportOptions(
        transactions=True, locks=True, block_leaders=True, average_time=True, agent_jobs=True,
        outer_command=True, formatted=True, task_level=2, plans=1, deltas=True, session_options=True, blocked_resources=True,
    )
    return _report(Tables(spark, base), o)


def collapse_processes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return RP.collapse_processes(t.request_samples, t.session_samples, t.waiting_samples)


def attach_plans(spark: SparkSession, base: str, mode: int = 1) -> DataFrame:
    t = Tables(spark, base)
    return RP.attach_plans(t.request_samples, t.cache_stats, mode)


def sort_report(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Session activity ordered per snapshot (default: CPU descending)."""
    t = Tables(spark, base)
    act = A.session_activity(t.session_samples, t.request_samples).select(*A.SESSION_ACTIVITY_COLUMNS)
    return RP.sort_report(act, keys if keys is not None else "cpu")


def select_columns(spark: SparkSession, base: str, patterns: list[str] | None = None) -> DataFrame:
    """Session activity projected by wildcard patterns (default: ids, then every *time* column)."""
    t = Tables(spark, base)
    act = A.session_activity(t.session_samples, t.request_samples).select(*A.SESSION_ACTIVITY_COLUMNS)
    return RP.select_columns(act, patterns or ["session_id", "request_id", "*time*", "*reads"])


def activity_history_append(
    spark: SparkSession,
    base: str,
    destination: str | None = None,
    options: RP.ReportOptions | None = None,
    definition_only: bool = False,
):
    """Append one report run, tagged with a run id, to a history table and return that run's rows.

    With ``definition_only`` the matching table definition (DDL) is returned
    instead and nothing is written.
    """
    report = _report(Tables(spark, base), options)
    if definition_only:
        return report_ddl(report)
    run_id = uuid.uuid4().hex
    path = destination or state_dir(spark, "activity_history")
    report.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.parquet(f"{path}/run_id={run_id}").withColumn("run_id", F.lit(run_id))


def currently_executing(spark: SparkSession, base: str, include_system: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return RP.currently_executing(t.session_samples, t.request_samples, t.server_samples, t.sql_texts, t.database_catalog, include_system, t.database_objects)


def running_requests(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return RP.running_requests(t.request_samples, t.session_samples, t.waiting_samples, t.sql_texts, t.cache_stats)


def snapshot_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows read and distinct rows kept per server and snapshot of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("server_id", "snapshot_ts").agg(
        F.sum("_n").alias("rows_read"), F.count(F.lit(1)).alias("rows_kept")
    ).select(F.lit(name).alias("table_name"), "server_id", "snapshot_ts", "rows_read", "rows_kept")


def snapshot_ingest(spark: SparkSession, base: str, output: str | bool | None = None) -> DataFrame:
    """Load the five snapshot tables with declared schemas and count rows read and kept.

    Kept rows are written per table partitioned by snapshot date (to
    ``output``, by default next to the checkpoint folder; ``False`` skips
    writing); rerunning a date replaces that date's partitions for readers
    (:func:`fleetwatch.sources.tables.read_date_partitions`).
    """
    t = Tables(spark, base)
    frames = {name: getattr(t, name) for name in SNAPSHOT_TABLES}
    output = output_path(spark, "snapshot_ingest", output)
    if output:
        for name, df in frames.items():
            kept = df.dropDuplicates().withColumn("snapshot_date", F.to_date("snapshot_ts"))
            replace_date_partitions(kept, f"{output}/{name}", "snapshot_date")
    return reduce(DataFrame.unionByName, [snapshot_counts(n, df) for n, df in frames.items()])
