"""Report writers keep earlier versions and readers see the newest one."""

from __future__ import annotations

import tempfile

from fleetwatch.plans import events, report
from fleetwatch.sources.tables import publish, read_date_partitions, read_published


def test_publish_keeps_versions_and_reads_newest(spark):
    root = tempfile.mkdtemp(prefix="pub-") + "/r"
    publish(spark.range(3), root)
    publish(spark.range(5), root, fmt="parquet")
    assert read_published(spark, root).count() == 5
    csv_root = tempfile.mkdtemp(prefix="csv-") + "/c"
    publish(spark.createDataFrame([("a,b", 1)], "t string, n long"), csv_root, fmt="csv")
    assert [tuple(r) for r in read_published(spark, csv_root, fmt="csv").collect()] == [("a,b", "1")]


def test_rerun_of_a_date_replaces_it_for_readers(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-") + "/events"
    first = events.event_file_ingest(spark, sf001, output=out, quarantine_output=out + "_bad")
    events.event_file_ingest(spark, sf001, output=out)
    back = read_date_partitions(spark, out, "event_date")
    assert back.count() == first.count()
    assert read_published(spark, out + "_bad").count() > 0


def test_snapshot_ingest_writes_kept_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="snap-")
    counts = report.snapshot_ingest(spark, sf001, output=out)
    kept = {r.table_name: r.k for r in counts.groupBy("table_name").agg({"rows_kept": "sum"}).withColumnRenamed("sum(rows_kept)", "k").collect()}
    report.snapshot_ingest(spark, sf001, output=out)
    assert read_date_partitions(spark, f"{out}/session_samples", "snapshot_date").count() == kept["session_samples"]
    assert read_date_partitions(spark, f"{out}/lock_samples", "snapshot_date").count() == kept["lock_samples"]


def test_activity_history_append_returns_this_run(spark, sf001):
    dest = tempfile.mkdtemp(prefix="hist-") + "/h"
    a = report.activity_history_append(spark, sf001, destination=dest)
    b = report.activity_history_append(spark, sf001, destination=dest)
    assert a.count() == b.count() > 0
    assert isinstance(report.activity_history_append(spark, sf001, definition_only=True), str)


def test_activity_report_options(spark, sf001):
    from fleetwatch.operators.report import ReportOptions

    plain = report.activity_report(spark, sf001, ReportOptions())
    assert "outer_command" not in plain.columns and "input_buffer" not in plain.columns
    full = report.activity_report(spark, sf001, ReportOptions(outer_command=True, columns=["session_id", "outer_command"]))
    assert full.columns == ["server_id", "snapshot_ts", "session_id", "outer_command", "rank"]
    assert full.filter("outer_command rlike '[\\\\x01-\\\\x08]'").count() == 0
    ranks = full.groupBy("server_id", "snapshot_ts").agg({"rank": "max", "*": "count"}).collect()
    assert all(r["max(rank)"] == r["count(1)"] for r in ranks)


def test_read_snapshots_unions_host_versions(spark):
    import datetime as dt

    from fleetwatch.sources.tables import read_snapshots

    old = tempfile.mkdtemp(prefix="old-host-") + "/w"
    new = tempfile.mkdtemp(prefix="new-host-") + "/w"
    ts = dt.datetime(2026, 12, 7, 1)
    # An older host exports fewer columns than a newer one.
    spark.createDataFrame([(1, ts, "0x1", 5)], "server_id long, snapshot_ts timestamp, waiting_task_address string, wait_duration_ms long").write.parquet(old)
    spark.createDataFrame([(2, ts, "0x2", 7, "LCK_M_S")], "server_id long, snapshot_ts timestamp, waiting_task_address string, wait_duration_ms long, wait_type string").write.parquet(new)
    df = read_snapshots(spark, "waiting_samples", [old, new])
    got = {(r.server_id, r.wait_duration_ms, r.wait_type, r.session_id) for r in df.collect()}
    assert got == {(1, 5, None, None), (2, 7, "LCK_M_S", None)}
    assert "blocking_session_id" in df.columns
