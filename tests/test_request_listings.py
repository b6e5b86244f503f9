"""Listings of running requests, the report's options and write steps, on rows made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from fleetwatch.operators import health as H
from fleetwatch.operators import report as RP
from fleetwatch.operators import ring as G
from fleetwatch.plans import events, report
from fleetwatch.sources.tables import read_published
from tests.rows import frame

T = datetime(2026, 12, 7, 12)
AT = {"server_id": 1, "snapshot_ts": T}


def request(session, **more):
    return {**AT, "session_id": session, "request_id": 0, "status": "running", "start_time": T, "blocking_session_id": 0, "statement_start_offset": 0, "statement_end_offset": -1, "total_elapsed_time": 5, "tasks": [], **more}


def test_executing_requests_name_their_module_and_an_idle_blocker(spark):
    requests = [
        request(60, sql_handle="0xA", database_id=5, blocking_session_id=70, total_elapsed_time=-3), request(61, sql_handle="0xB", blocking_session_id=60),
        request(62, wait_type="WAITFOR"), request(63, status="sleeping"), request(64, blocking_session_id=71), request(65, blocking_session_id=99),
    ]
    sessions = [{**AT, "session_id": 70, "most_recent_sql_handle": "0xB", "input_buffer": "unused"}, {**AT, "session_id": 71, "input_buffer": "EXEC last"}, {**AT, "session_id": 60}]
    texts = [{"server_id": 1, "sql_handle": "0xA", "dbid": 5, "objectid": 9, "text": "SELECT a"}, {"server_id": 1, "sql_handle": "0xB", "text": " UPDATE b "}]
    objects = [{**AT, "database_id": 5, "object_id": 9, "object_name": "usp_a", "schema_name": "dbo"}]
    got = RP.currently_executing(
        frame(spark, "session_samples", sessions), frame(spark, "request_samples", requests), frame(spark, "server_samples", [{**AT, "cpu_count": 8}]),
        frame(spark, "sql_texts", texts), frame(spark, "database_catalog", []), objects=frame(spark, "database_objects", objects),
    ).collect()
    assert {r.session_id: (r.object_name, r.statement, r.blocker_statement, r.elapsed_ms, r.server_cpus) for r in got} == {
        60: ("usp_a", "SELECT a", " UPDATE b ", 0, 8), 61: (None, "UPDATE b", "SELECT a", 5, 8), 64: (None, None, "EXEC last", 5, 8), 65: (None, None, None, 5, 8),
    }


def test_running_requests_are_ranked_longest_first(spark):
    requests = [
        request(60, total_elapsed_time=7, estimated_completion_time=60_000, wait_resource="5:1:1", task_space=None), request(61, total_elapsed_time=9, wait_resource="KEY: 5:1 (ab)"),
        request(20), request(62, total_elapsed_time=1, plan_handle="0xP"),
    ]
    sessions = [{**AT, "session_id": i, "is_user_process": i != 61, "group_id": 3, "login_name": "ann"} for i in (60, 61, 62)]
    got = RP.running_requests(*(frame(spark, t, rows) for t, rows in (
        ("request_samples", requests), ("session_samples", sessions), ("waiting_samples", []), ("sql_texts", []), ("cache_stats", []),
    ))).collect()
    assert [(r.session_id, r.estimated_finish, r.wait_page_type, r.plan_source, r.workload_group_id) for r in sorted(got, key=lambda r: r.rank)] == [
        (60, T + timedelta(minutes=1), "PFS", None, 3), (62, None, None, "live", 3),
    ]


def test_each_option_adds_the_columns_of_its_operator(spark, sf0001):
    plain = set(report.activity_report(spark, sf0001, RP.ReportOptions()).columns)
    added = {
        "plans": (1, {"query_plan_handle", "plan_source"}), "deltas": (True, {"reads_delta", "cpu_delta"}), "session_options": (True, {"arithabort", "isolation_level"}),
        "blocked_resources": (True, {"blocked_resources"}), "locks": (True, {"lock_xml"}), "transactions": (True, {"tran_start_time"}), "agent_jobs": (True, {"job_id"}),
    }
    for option, (value, columns) in added.items():
        rows = report.activity_report(spark, sf0001, RP.ReportOptions(**{option: value}))
        assert columns <= set(rows.columns) - plain and len(set(rows.columns)) == len(rows.columns), option
    everything = report.activity_report(spark, sf0001)
    assert len(set(everything.columns)) == len(everything.columns)
    assert everything.count() >= report.activity_report(spark, sf0001, RP.ReportOptions()).count()


def test_blocked_resources_have_object_names(spark):
    waits = [{**AT, "waiting_task_address": a, "session_id": 60, "wait_type": "LCK_M_X", "resource_description": d} for a, d in (("1", "objectlock lockPartition=0 objid=9 subresource=FULL dbid=5 id=lock1 mode=X associatedObjectId=9"), ("2", "keylock hobtid=77 dbid=5 id=lock2 mode=X"))]
    objects = [{**AT, "database_id": 5, "object_id": 9, "index_id": 1, "hobt_id": 77, "object_name": "Orders", "schema_name": "dbo", "index_name": "PK"}]
    (row,) = RP.blocked_by_session(frame(spark, "waiting_samples", waits), frame(spark, "database_catalog", []), frame(spark, "database_objects", objects)).collect()
    assert [(x.lock_type, x.object_name, x.index_name) for x in row.blocked_resources] == [("keylock", "Orders", "PK"), ("objectlock", "Orders", None)]


def test_reports_keep_unparsable_documents_apart(spark, sf001):
    for job in (events.error_report, events.statement_duration_report):
        out = tempfile.mkdtemp(prefix="report-") + "/r"
        assert sorted(map(repr, job(spark, sf001, output=out).collect())) == sorted(map(repr, job(spark, sf001, output=False).collect()))
        bad = read_published(spark, f"{out}_quarantine")
        assert bad.count() > 0 and {"server_id", "file_name", "file_offset"} <= set(bad.columns)


def test_out_of_memory_records(spark):
    record = "<Record id='1' type='RING_BUFFER_OOM' time='500'><OOM><Action>FAIL_PAGE_ALLOCATION</Action><Resources>7</Resources><Task>0x1</Task><Pool>2</Pool></OOM><MemoryRecord><AvailablePhysicalMemory>2048</AvailablePhysicalMemory></MemoryRecord></Record>"
    later = {**AT, "snapshot_ts": T + timedelta(hours=2)}
    ring = [{**at, "ring_buffer_type": kind, "timestamp": 500, "record": text} for at, kind, text in ((AT, "RING_BUFFER_OOM", record), (later, "RING_BUFFER_OOM", record), (AT, "RING_BUFFER_OOM", "<Record"), (AT, "OTHER", record))]
    (row,) = G.oom_events(frame(spark, "ring_records", ring), frame(spark, "server_samples", [{**AT, "ms_ticks": 1500}, {**later, "ms_ticks": 7_201_500}])).collect()
    assert (row.action, row.resources, row.task, row.pool_id, row.available_physical_mb, row.event_time) == ("FAIL_PAGE_ALLOCATION", 7, "0x1", 2, 2, T - timedelta(seconds=1))


def test_health_findings_unite_all_verdicts(spark):
    def rows(columns, *values):
        return spark.createDataFrame([(1, T, *v) for v in values], f"server_id long, snapshot_ts timestamp, {columns}")

    got = H.health_findings(
        rows("verdict string, current_maxdop long, recommended_maxdop long", ("WARNING_X", 0, 8)), rows("verdict string, nodes_one_cpu long, nodes_no_cpu long", ("OK", 0, 0)),
        rows("verdict string, current_mb long, recommended_mb long", (None, 1, 2)),
        rows("max_memory_verdict string, min_memory_verdict string, free_memory_verdict string, committed_memory_verdict string, max_mb long, min_mb long", ("OK", "INFO_Y", None, None, 1, 2)),
        rows("locked_pages boolean", (False,)), rows("verdict string, processor_name string", ("NOT_AFFECTED", "cpu")), rows("alert_level int", (70,), (90,), (None,)),
    ).collect()
    assert {(r.check, r.severity, r.code) for r in got} == {
        ("max degree of parallelism", "warning", "WARNING_X"), ("numa node affinity", "ok", "OK"), ("maximum memory", "ok", "OK"), ("minimum memory", "info", "INFO_Y"),
        ("locked pages", "info", "INFO_NOT_LOCKED"), ("firmware", "ok", "NOT_AFFECTED"), ("cpu utilization", "warning", "WARNING_CPU_90"),
    }
