"""Rules of the activity report and its helpers, on hand-built rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import activity as A
from fleetwatch.operators import common
from fleetwatch.operators import locks as L
from fleetwatch.operators import report as RP
from fleetwatch.plans import report as plans
from tests.rows import frame

NOON, LATER = datetime(2026, 12, 7, 12), datetime(2026, 12, 7, 14)


def test_login_filters_take_domain_names(spark):
    rows = [(r"FLEET\dev1",), (r"FLEET\ops",), ("dev1",), (None,)]
    logins = spark.createDataFrame(rows, "login_name string")
    assert [r[0] for r in logins.where(A._filter_match("login", r"FLEET\dev%")).collect()] == [r"FLEET\dev1"]
    assert logins.where(~A._filter_match("login", r"fleet\%")).count() == 2


def test_idle_sessions_have_display_columns(spark, sf0001):
    report = plans.activity_report(spark, sf0001)
    idle = report.where("request_id is null")
    assert idle.count() > 0
    assert idle.where("elapsed_text is null and elapsed_ms is not null").count() == 0
    assert "open_transaction_count" in report.columns


def test_every_sortable_column_exists_or_is_refused(spark, sf0001):
    report = plans.activity_report(spark, sf0001).drop("rank")
    for column in ("task_count", "pending_io", "memory_usage", "open_transaction_count"):
        assert "rank" in RP.sort_report(report, [(column, True)]).columns
    with pytest.raises(ValueError, match="no column"):
        RP.sort_report(report.drop("task_count"), [("task_count", True)])


def test_uncatalogued_database_appears_once_in_the_lock_tree(spark):
    base = {"server_id": 1, "snapshot_ts": NOON, "request_session_id": 60, "request_request_id": 0, "request_exec_context_id": 0,
            "resource_database_id": 99, "request_mode": "S", "request_type": "LOCK", "request_status": "GRANT"}
    locks = frame(spark, "lock_samples", [
        {**base, "resource_type": "DATABASE", "resource_associated_entity_id": 0},
        {**base, "resource_type": "OBJECT", "resource_associated_entity_id": 5},
    ])
    (row,) = L.lock_tree(locks, frame(spark, "database_catalog", [])).collect()
    assert [(d.database_id, len(d.locks), len(d.objects)) for d in row.databases] == [(99, 1, 1)]


def test_a_setting_missing_from_the_latest_snapshot_is_null(spark):
    config = frame(spark, "config_samples", [
        {"server_id": 1, "snapshot_ts": NOON, "name": "max degree of parallelism", "value_in_use": 8},
        {"server_id": 1, "snapshot_ts": LATER, "name": "another", "value_in_use": 1},
    ])
    samples = spark.createDataFrame([(1, NOON), (1, LATER)], "server_id bigint, snapshot_ts timestamp")
    found = common.with_settings(samples, config, {"max degree of parallelism": "maxdop"})
    assert [r.maxdop for r in found.orderBy("snapshot_ts").collect()] == [8, None]


def test_batch_plan_is_the_one_executed_last(spark):
    requests = frame(spark, "request_samples", [{"server_id": 1, "snapshot_ts": LATER, "session_id": 60, "request_id": 0, "sql_handle": "0x01"}])
    stats = frame(spark, "cache_stats", [
        {"server_id": 1, "snapshot_ts": NOON, "kind": "statement", "sql_handle": "0x01", "plan_handle": plan, "last_execution_time": at, "cached_time": NOON}
        for plan, at in (("0x0b", NOON), ("0x0a", LATER))
    ])
    (row,) = RP.attach_plans(requests, stats, mode=2).select(F.col("query_plan_handle")).collect()
    assert row[0] == "0x0a"


def test_a_live_plan_leaves_the_last_finished_one_visible(spark):
    request = {"server_id": 1, "snapshot_ts": LATER, "request_id": 0, "statement_start_offset": 0, "statement_end_offset": -1}
    requests = frame(spark, "request_samples", [
        {**request, "session_id": 60, "sql_handle": "0x01", "plan_handle": "0x0c"},
        {**request, "session_id": 61, "sql_handle": "0x01"},
        {**request, "session_id": 62, "sql_handle": "0x02", "plan_handle": "0x0d"},
        {**request, "session_id": 63, "sql_handle": "0x02"},
    ])
    stats = frame(spark, "cache_stats", [{
        "server_id": 1, "snapshot_ts": NOON, "kind": "statement", "sql_handle": "0x01", "plan_handle": "0x0a",
        "statement_start_offset": 0, "statement_end_offset": -1, "last_execution_time": NOON, "cached_time": NOON,
    }])
    got = {r.session_id: (r.query_plan_handle, r.plan_source, r.last_plan_handle) for r in RP.attach_plans(requests, stats).collect()}
    assert got == {
        60: ("0x0c", "live", "0x0a"), 61: ("0x0a", "statement", "0x0a"), 62: ("0x0d", "live", None), 63: (None, None, None),
    }
