"""Event-file jobs over a telemetry folder.

Each function takes the Spark session and the folder holding the collected
tables and returns the job's result DataFrame. Jobs with an ``output``
argument also write their result there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import events as E
from fleetwatch.sources.tables import Tables, output_path, publish, state_dir, stored, write_partitioned_by_date


def _parsed_apart(spark: SparkSession, base: str, names: tuple[str, ...] | None, quarantine_output: str) -> DataFrame:
    """Parse event documents once, publish those that do not parse and return all as a stored table."""
    shredded = stored(E.shred_events(Tables(spark, base).xe_events, names), "shredded")
    publish(E.quarantine(shredded), quarantine_output)
    return shredded


def event_file_ingest(spark: SparkSession, base: str, output: str | bool | None = None, quarantine_output: str | None = None) -> DataFrame:
    """Shred every captured event into header fields and name-value maps.

    The shredded events are written partitioned by event date (to ``output``,
    by default a folder next to the checkpoint folder; ``False`` skips it) and
    read back from there; rows that do not parse are published apart
    (``quarantine_output``, by default beside the events).
    """
    path = output_path(spark, "event_file_ingest", output)
    if path is None:
        return E.shredded_event_rows(E.shred_events(Tables(spark, base).xe_events))
    rows = E.shredded_event_rows(_parsed_apart(spark, base, None, quarantine_output or f"{path}_quarantine"))
    written = write_partitioned_by_date(rows, path, "event_ts")
    try:
        return spark.read.parquet(written).select(*rows.columns)
    except AnalysisException:
        # No event parsed: the version holds no data file to read back.
        return rows


def error_events(spark: SparkSession, base: str) -> DataFrame:
    return E.error_events(Tables(spark, base).xe_events).select(*E.ERROR_EVENT_COLUMNS)


def error_enrichment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    enriched = E.enrich_errors(E.error_events(t.xe_events), t.sql_texts, t.database_catalog)
    return enriched.select(
        "server_id", "file_name", "file_offset", "event_ts", "error_number", "database_id",
        "database_name", "object_id", "statement",
    )


def error_report(spark: SparkSession, base: str, output: str | bool | None = None) -> DataFrame:
    """Which errors happen most, where and since when, written as a table.

    The summary is published to ``output`` (by default a folder next to the
    checkpoint folder; ``False`` skips writing) and read back from there. Error
    documents that do not parse are published beside it (``_quarantine``).
    """
    t = Tables(spark, base)
    path = output_path(spark, "error_report", output)
    errors = E.error_events(t.xe_events) if path is None else E.typed_errors(_parsed_apart(spark, base, (E.ERROR_EVENT,), f"{path}_quarantine"))
    report = E.error_summary(E.enrich_errors(errors, t.sql_texts, t.database_catalog))
    if path is None:
        return report
    return spark.read.parquet(publish(report, path))


def error_noise_filter(spark: SparkSession, base: str) -> DataFrame:
    errors = E.filter_error_noise(E.error_events(Tables(spark, base).xe_events))
    return errors.select(
        "server_id", "file_name", "file_offset", "event_ts", "error_number", "severity", "message",
        "client_app_name",
    )


def error_timeline(spark: SparkSession, base: str, exclude_numbers: tuple[int, ...] = (), exclude_apps: tuple[str, ...] = ()) -> DataFrame:
    return E.error_timeline(E.error_events(Tables(spark, base).xe_events), exclude_numbers, exclude_apps)


def error_overview(spark: SparkSession, base: str) -> DataFrame:
    return E.error_overview(E.error_events(Tables(spark, base).xe_events))


def error_hosts_approx(spark: SparkSession, base: str) -> DataFrame:
    return E.error_hosts_approx(E.error_events(Tables(spark, base).xe_events))


def error_history_retention(
    spark: SparkSession,
    base: str,
    log_date: str = "2026-12-07",
    keep_days: int = 15,
    from_date: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Append the dated error summary to a history table and read it back.

    The history is partitioned by ``log_date``: a load replaces the rows of
    its own date and expires loads older than ``keep_days`` before ``log_date``,
    and the read-back only opens the folders of dates from ``from_date`` on. ``history`` defaults to a folder next to the session's
    checkpoint folder.
    """
    from fleetwatch.operators.history import replace_and_expire, read_history

    path = history or state_dir(spark, "error_history")
    summary = error_report(spark, base, output=False).withColumn("log_date", F.to_date(F.lit(log_date)))
    replace_and_expire(spark, summary, path, "log_date", log_date, keep_days)
    out = read_history(spark, path, "log_date", from_date or log_date)
    return out.select(
        "log_date", "server_id", "database_id", "object_id", "error_number", "message", "client_app_name",
        "error_count", "first_ts", "last_ts",
    )


def hourly_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return E.hourly_event_counts(Tables(spark, base).xe_events)


def statement_events(spark: SparkSession, base: str) -> DataFrame:
    return E.statement_events(Tables(spark, base).xe_events).select(*E.STATEMENT_EVENT_COLUMNS)


def statement_duration_report(spark: SparkSession, base: str, output: str | bool | None = None) -> DataFrame:
    """Per server and object: duration statistics of statements passing the capture filter.

    Written as a table to ``output`` (default: next to the checkpoint folder;
    ``False`` skips writing) and read back from there. Statement documents that
    do not parse are published beside it (``_quarantine``).
    """
    path = output_path(spark, "statement_duration_report", output)
    if path is None:
        return E.duration_by_object(E.filter_statement_events(E.statement_events(Tables(spark, base).xe_events)))
    statements = E.typed_statements(_parsed_apart(spark, base, E.STATEMENT_EVENTS, f"{path}_quarantine"))
    report = E.duration_by_object(E.filter_statement_events(statements))
    return spark.read.parquet(publish(report, path))


def statement_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return E.duration_quantiles(E.statement_events(Tables(spark, base).xe_events))


def latest_deadlocks(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return E.latest_deadlocks(Tables(spark, base).xe_events, n)


def deadlock_frames(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return E.deadlock_frames(E.latest_deadlock_reports(Tables(spark, base).xe_events, n))


def deadlock_report(
    spark: SparkSession, base: str, deadlock_no: int | None = None, n: int = 50, output: str | bool | None = None
) -> DataFrame:
    """Deadlock frames with statement, database, object, job and victim flag, written as a table.

    Published to ``output`` (default: next to the checkpoint folder; ``False``
    skips writing) and read back from there.
    """
    t = Tables(spark, base)
    frames = E.deadlock_frames(E.latest_deadlock_reports(t.xe_events, n))
    report = E.deadlock_summary(frames, t.sql_texts, t.database_catalog, deadlock_no)
    path = output_path(spark, "deadlock_report", output)
    if path is None:
        return report
    return spark.read.parquet(publish(report, path))


def deadlock_counts(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return E.deadlock_counts(deadlock_report(spark, base, None, n, output=False))
