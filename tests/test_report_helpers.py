"""Report helpers on hand-built rows: sorting, column selection, lock trees, process folding."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetwatch.operators import locks as L
from fleetwatch.operators import report as RP
from tests.rows import frame

TS = dt.datetime(2026, 12, 7, 3, 0)


def activity_rows(spark):
    return spark.createDataFrame(
        [(1, TS, 51, 0, 10, TS), (1, TS, 52, 0, 30, TS), (1, TS, 53, None, 30, TS - dt.timedelta(minutes=1)), (2, TS, 51, 0, 5, TS)],
        "server_id long, snapshot_ts timestamp, session_id long, request_id long, cpu_time long, start_time timestamp",
    )


def test_sort_report_presets_and_first_mention(spark):
    df = activity_rows(spark)
    got = [(r.server_id, r.session_id, r.rank) for r in RP.sort_report(df, "cpu").orderBy("server_id", "rank").collect()]
    assert got == [(1, 53, 1), (1, 52, 2), (1, 51, 3), (2, 51, 1)]  # ties on cpu fall back to start time
    keys = [("session_id", False), ("session_id", True)]
    got = [r.session_id for r in RP.sort_report(df, keys).filter("server_id = 1").orderBy("rank").collect()]
    assert got == [53, 52, 51]
    with pytest.raises(ValueError):
        RP.sort_report(df, [("not_a_column", True)])
    with pytest.raises(ValueError):
        RP.sort_report(df, "nope")


def test_select_columns_patterns(spark):
    df = activity_rows(spark)
    out = RP.select_columns(df, ["*_time", "session_id"])
    assert out.columns == ["server_id", "snapshot_ts", "cpu_time", "start_time", "session_id"]
    out = RP.select_columns(df, ["*_time", "session_id", "s*"])
    assert out.columns == ["cpu_time", "start_time", "session_id", "server_id", "snapshot_ts"]
    with pytest.raises(ValueError):
        RP.select_columns(df, ["nothing*"])


def test_lock_tree_groups_objects_under_databases(spark):
    def lock(rt, entity, mode, desc=""):
        return {"server_id": 1, "snapshot_ts": TS, "request_session_id": 60, "request_request_id": 0, "request_exec_context_id": 0,
                "resource_type": rt, "resource_subtype": "", "resource_database_id": 7, "resource_description": desc,
                "resource_associated_entity_id": entity, "resource_lock_partition": 0, "request_mode": mode,
                "request_type": "LOCK", "request_status": "GRANT", "request_owner_type": "TRANSACTION"}

    locks = frame(spark, "lock_samples", [
        lock("DATABASE", 0, "S"), lock("OBJECT", 99, "IX"), lock("PAGE", 500, "IX", "1:3"),
        lock("KEY", 500, "X", "(ab)"), lock("KEY", 500, "X", "(cd)"),
    ])
    catalog = frame(spark, "database_catalog", [{"server_id": 1, "snapshot_ts": TS, "database_id": 7, "name": "Sales"}])
    rows = L.lock_tree(locks, catalog).collect()
    assert len(rows) == 1
    db = rows[0].databases[0]
    assert (db.database_id, db.database_name) == (7, "Sales")
    assert [(x.resource_type, x.lock_count) for x in db.locks] == [("DATABASE", 1)]
    by_unit = {(o.object_id, o.hobt_id): o.lock_count for o in db.objects}
    assert by_unit == {(99, None): 1, (None, 500): 3}
    assert "<locks>" in rows[0].lock_xml
    summary = {(r.resource_type, r.page_type, r.lock_count) for r in L.lock_summary(locks).collect()}
    assert ("PAGE", "SGAM", 1) in summary and ("KEY", None, 2) in summary


def test_collapse_processes_folds_tasks(spark):
    requests = frame(spark, "request_samples", [{
        "server_id": 1, "snapshot_ts": TS, "session_id": 70, "request_id": 0,
        "tasks": [{"exec_context_id": 0, "task_address": "0xA"}, {"exec_context_id": 1, "task_address": "0xB"}],
    }])
    sessions = frame(spark, "session_samples", [
        {"server_id": 1, "snapshot_ts": TS, "session_id": 70, "login_name": "app"},
        {"server_id": 1, "snapshot_ts": TS, "session_id": 71, "login_name": "idle"},
    ])
    waits = frame(spark, "waiting_samples", [
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0xA", "session_id": 70, "wait_type": "CXPACKET", "wait_duration_ms": 5, "blocking_session_id": 70},
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0xB", "session_id": 70, "wait_type": "CXPACKET", "wait_duration_ms": 9, "blocking_session_id": 70},
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0xC", "session_id": 71, "wait_type": "LCK_M_S", "wait_duration_ms": 3, "blocking_session_id": 70},
    ])
    got = {(r.session_id, r.request_id, r.wait_type, r.blocking_session_id, r.wait_duration_ms, r.tasks, r.login_name)
           for r in RP.collapse_processes(requests, sessions, waits).collect()}
    assert got == {(70, 0, "CXPACKET", None, 9, 2, "app"), (71, 0, "LCK_M_S", 70, 3, 1, "idle")}
