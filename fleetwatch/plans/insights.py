"""Jobs that bring several telemetry tables of a folder together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import activity as A
from fleetwatch.operators import blocking as B
from fleetwatch.operators import ddl as D
from fleetwatch.operators import events as E
from fleetwatch.operators import health as H
from fleetwatch.operators import insights as I
from fleetwatch.operators import ring as G
from fleetwatch.sources.tables import Tables, output_path, publish


def config_drift(spark: SparkSession, base: str) -> DataFrame:
    return I.config_drift(Tables(spark, base).config_samples)


def statement_regressions(spark: SparkSession, base: str) -> DataFrame:
    return I.statement_regressions(Tables(spark, base).cache_stats)


def schema_change_errors(spark: SparkSession, base: str, window_minutes: int = 60) -> DataFrame:
    t = Tables(spark, base)
    errors = E.filter_error_noise(E.error_events(t.xe_events))
    return I.schema_change_errors(D.ddl_audit(t.ddl_messages, t.session_samples), errors, t.database_catalog, window_minutes)


def workload_fingerprints(spark: SparkSession, base: str, output: str | bool | None = None) -> DataFrame:
    """Load per statement without its literals, written as a table.

    Published to ``output`` (default: next to the checkpoint folder; ``False``
    skips writing) and read back from there.
    """
    rows = I.workload_fingerprints(E.statement_events(Tables(spark, base).xe_events))
    path = output_path(spark, "workload_fingerprints", output)
    return rows if path is None else spark.read.parquet(publish(rows, path))


def incident_timeline(spark: SparkSession, base: str, gap_minutes: int = 5) -> DataFrame:
    t = Tables(spark, base)
    errors = E.filter_error_noise(E.error_events(t.xe_events))
    return I.incident_timeline(errors, E.deadlock_times(t.xe_events), G.oom_events(t.ring_records, t.server_samples), t.server_samples, gap_minutes)


def blocking_causes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    heads, statements = B.head_blockers(t.request_samples), A.statement_text(t.request_samples, t.sql_texts)
    return I.blocking_causes(heads, t.request_samples, t.session_samples, statements)


def storage_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return I.storage_forecast(H.disk_space(t.database_catalog), t.trace_events, t.database_catalog)


def recovery_exposure(spark: SparkSession, base: str) -> DataFrame:
    return I.recovery_exposure(Tables(spark, base).database_catalog)


def deadlock_patterns(spark: SparkSession, base: str) -> DataFrame:
    return I.deadlock_patterns(E.deadlock_reports(Tables(spark, base).xe_events))
