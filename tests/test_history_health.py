"""Dated error history (replace, expire, pruned read) and health-check rules on hand-built samples."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fleetwatch.operators import health as H
from fleetwatch.operators.history import read_history, replace_and_expire
from fleetwatch.plans import events
from tests.rows import frame


def test_history_replaces_same_date_and_expires_old(spark):
    root = tempfile.mkdtemp(prefix="hist-") + "/h"
    def load(day, n):
        return spark.createDataFrame([(day, i) for i in range(n)], "log_date string, v long").withColumn("log_date", F.to_date("log_date"))
    replace_and_expire(spark, load("2026-11-01", 2), root, "log_date", "2026-11-01", 15)
    replace_and_expire(spark, load("2026-11-20", 3), root, "log_date", "2026-11-20", 15)
    replace_and_expire(spark, load("2026-11-20", 4), root, "log_date", "2026-11-20", 15)
    out = read_history(spark, root, "log_date", "2026-01-01")
    counts = {str(r.log_date): r.n for r in out.groupBy("log_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"2026-11-20": 4}


def test_error_history_job_equals_report_and_is_idempotent(spark, sf001):
    hist = tempfile.mkdtemp(prefix="errhist-") + "/h"
    first = events.error_history_retention(spark, sf001, history=hist)
    report = events.error_report(spark, sf001)
    cols = ["server_id", "database_id", "object_id", "error_number", "message", "client_app_name", "error_count", "first_ts", "last_ts"]
    assert sorted(map(tuple, first.select(*cols).collect()), key=repr) == sorted(map(tuple, report.select(*cols).collect()), key=repr)
    again = events.error_history_retention(spark, sf001, history=hist)
    assert again.count() == first.count()


def sample(**kw):
    base = {
        "server_id": 1, "snapshot_ts": dt.datetime(2026, 12, 7, 1), "version_int": 16 << 24, "total_physical_kb": 64 * 1024 * 1024,
        "max_workers_count": 512, "arch": 64, "edition_id": 1, "engine_edition": 3, "virtual_machine_type": 0, "os_type": "Windows",
        "schedulers": [], "collector_session_id": 55, "ms_ticks": 0,
    }
    base.update(kw)
    return base


def sched(node, online=True, sid=0):
    return {"scheduler_id": sid, "cpu_id": sid, "parent_node_id": node, "is_online": online, "status": "VISIBLE ONLINE"}


def config(name, value, ts=dt.datetime(2026, 12, 7)):
    return {"server_id": 1, "snapshot_ts": ts, "configuration_id": 1, "name": name, "value": value, "value_in_use": value}


def test_maxdop_rules(spark):
    one_node = [sched(0, sid=i) for i in range(4)]
    two_nodes = [sched(i % 2, sid=i) for i in range(40)]
    servers = frame(spark, "server_samples", [
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 1), schedulers=one_node),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 3), schedulers=two_nodes),
    ])
    cfg = frame(spark, "config_samples", [config("max degree of parallelism", 0)])
    got = {r.snapshot_ts.hour: (r.cpus, r.numa_nodes, r.recommended_maxdop, r.verdict) for r in H.check_maxdop(servers, cfg).collect()}
    assert got[1] == (4, 1, 4, "OK")           # one node, a <= 8, current 0 is allowed
    assert got[3] == (40, 2, 10, "WARNING")    # c = 20 > 15: ceil(20 / 2) = 10; current 0 warns


def test_recommended_memory(spark):
    servers = frame(spark, "server_samples", [
        sample(total_physical_kb=16 * 1024 * 1024, max_workers_count=512),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 3), total_physical_kb=256 * 1024 * 1024, edition_id=284895786, engine_edition=2),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 5), total_physical_kb=256 * 1024 * 1024, edition_id=5, engine_edition=2),
    ])
    cfg = frame(spark, "config_samples", [config("max server memory (MB)", 2147483647)])
    got = {r.snapshot_ts.hour: (r.recommended_mb, r.verdict) for r in H.recommend_max_memory(servers, cfg).collect()}
    assert got[1] == (16384 - 2560 - 512 * 2.0, "WARNING")
    assert got[3] == (65536.0, "WARNING")
    assert got[5] == (None, None)


def test_numa_affinity(spark):
    servers = frame(spark, "server_samples", [
        sample(schedulers=[sched(0, sid=0), sched(0, sid=1), sched(1, sid=2), sched(1, False, sid=3)]),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 3), schedulers=[sched(0, sid=0), sched(0, sid=1), sched(1, False, sid=2)]),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 5), schedulers=[sched(0, sid=0), sched(0, sid=1)]),
    ])
    got = {r.snapshot_ts.hour: r.verdict for r in H.check_numa_affinity(servers).collect()}
    assert got == {1: "WARNING_ONE_CPU", 3: "WARNING_NO_CPU"}


def test_processor_affinity_bits(spark):
    scheds = [sched(0, sid=0), sched(0, sid=1), sched(1, sid=2), sched(1, sid=3)]
    for s in scheds:
        s["cpu_id"] = s["scheduler_id"]
    servers = frame(spark, "server_samples", [
        sample(schedulers=scheds),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 3), schedulers=scheds),
    ])
    cfg = frame(spark, "config_samples", [
        config("affinity mask", 0), config("affinity64 mask", 0),
        config("affinity mask", 0b0110, dt.datetime(2026, 12, 7, 2)), config("affinity64 mask", 0, dt.datetime(2026, 12, 7, 2)),
    ])
    got = {r.snapshot_ts.hour: r.affinity_bits for r in H.processor_affinity(servers, cfg).collect()}
    assert got == {1: "11_11", 3: "01_10"}


def test_memory_setting_verdicts(spark):
    gb = 1024 * 1024
    two_nodes = [sched(0, sid=0), sched(1, sid=1)]
    servers = frame(spark, "server_samples", [
        sample(total_physical_kb=16 * gb, available_physical_kb=8 * gb, committed_kb=100, committed_target_kb=200, schedulers=[sched(0)]),
        sample(snapshot_ts=dt.datetime(2026, 12, 7, 3), total_physical_kb=16 * gb, available_physical_kb=100 * 1024,
               virtual_machine_type=1, committed_kb=200, committed_target_kb=100, schedulers=two_nodes),
    ])
    cfg = frame(spark, "config_samples", [
        config("max server memory (MB)", 2147483647), config("min server memory (MB)", 0),
        config("max server memory (MB)", 12000, dt.datetime(2026, 12, 7, 2)), config("min server memory (MB)", 0, dt.datetime(2026, 12, 7, 2)),
    ])
    got = {r.snapshot_ts.hour: (r.max_memory_verdict, r.min_memory_verdict, r.free_memory_verdict, r.committed_memory_verdict)
           for r in H.check_memory_settings(servers, cfg).collect()}
    assert got[1] == ("WARNING_DEFAULT", "OK", "OK", "GROWING")
    # 12000 MB is above one node's 8192 MB; minimum 0 on a virtual machine; 100 MB free; target below committed.
    assert got[3] == ("WARNING_ABOVE_NODE", "WARNING_ZERO_ON_VM", "WARNING_LOW_FREE", "SHRINKING")


def test_history_keeps_other_dates_without_copying_them(spark):
    root = tempfile.mkdtemp(prefix="hist-") + "/h"

    def load(day, n):
        rows = spark.createDataFrame([(i,) for i in range(n)], "v long").withColumn("log_date", F.to_date(F.lit(day)))
        return replace_and_expire(spark, rows, root, "log_date", day, 15)

    load("2026-11-10", 5)
    newest = load("2026-11-20", 3)
    assert spark.read.parquet(newest).count() == 3
    counts = {str(r.log_date): r["count"] for r in read_history(spark, root, "log_date", "2026-01-01").groupBy("log_date").count().collect()}
    assert counts == {"2026-11-10": 5, "2026-11-20": 3}
    load("2026-11-20", 0)
    assert read_history(spark, root, "log_date", "2026-11-11").count() == 0
