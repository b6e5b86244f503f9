"""Ring-buffer and DDL audit jobs against an independent Python reading of the records."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from fleetwatch.operators import ddl as D
from fleetwatch.operators import ring as G
from fleetwatch.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def ticks(base):
    return {(r["server_id"], r["snapshot_ts"]): r["ms_ticks"] for r in table(base, "server_samples")}


def cpu_rows(base):
    out = []
    for r in table(base, "ring_records"):
        if r["ring_buffer_type"] != "RING_BUFFER_SCHEDULER_MONITOR":
            continue
        try:
            root = ET.fromstring(r["record"])
        except ET.ParseError:
            continue
        h = root.find("SchedulerMonitorEvent/SystemHealth")
        if root.tag != "Record" or h is None:
            continue
        out.append((r, int(root.get("id")), int(h.findtext("ProcessUtilization")), int(h.findtext("SystemIdle"))))
    return out


def test_cpu_history_latest_and_slices(spark, base):
    tk = ticks(base)
    hist = {}
    for r, rid, sql, idle in cpu_rows(base):
        k = (r["server_id"], r["snapshot_ts"])
        if k not in tk:
            continue
        when = r["snapshot_ts"] - dt.timedelta(milliseconds=tk[k] - r["timestamp"])
        key = (r["server_id"], rid, r["timestamp"])
        if key not in hist or r["snapshot_ts"] < hist[key][0]:
            hist[key] = (r["snapshot_ts"], when, sql, idle)
    t = Tables(spark, base)
    got = {(x.server_id, x.record_id, x.timestamp): (x.event_time, x.sql_cpu, x.idle, x.other_cpu) for x in G.cpu_utilization_history(t.ring_records, t.server_samples).collect()}
    assert got == {k: (v[1], v[2], v[3], max(100 - v[3] - v[2], 0)) for k, v in hist.items()}

    latest = {}
    for r, rid, sql, idle in cpu_rows(base):
        k = (r["server_id"], r["snapshot_ts"])
        if k not in latest or (rid, r["timestamp"]) > latest[k][0]:
            latest[k] = ((rid, r["timestamp"]), sql, idle)
    got = {(x.server_id, x.snapshot_ts): (x.record_id, x.sql_cpu, x.total_cpu) for x in G.cpu_latest(t.ring_records).collect()}
    assert got == {k: (v[0][0], v[1], 100 - v[2]) for k, v in latest.items()}

    slices = {}
    for r, rid, sql, idle in cpu_rows(base):
        k = (r["server_id"], r["snapshot_ts"])
        if k not in tk:
            continue
        for m in range(10, 130, 10):
            slices.setdefault((*k, m), [])
        age = (tk[k] - r["timestamp"]) / 60000.0
        if 0 <= age < 120:
            slices[(*k, int(age // 10) * 10 + 10)].append((sql, idle))
    want = {}
    for k, xs in slices.items():
        if xs:
            s, i = int(sum(a for a, _ in xs) / len(xs)), int(sum(b for _, b in xs) / len(xs))
            want[k] = (len(xs), s, i, max(100 - i - s, 0), 90 if i < 10 else 70 if i < 30 else None)
        else:
            want[k] = (0, None, None, 0, None)
    got = {(x.server_id, x.snapshot_ts, x.slice_minutes): (x.samples, x.avg_sql_cpu, x.avg_idle, x.avg_other, x.alert_level)
           for x in G.cpu_slices(t.ring_records, t.server_samples).collect()}
    assert got == want


KINDS = {f"{v}_{o}" for v in ("CREATE", "ALTER", "DROP") for o in ("FUNCTION", "INDEX", "PROCEDURE", "TABLE", "TRIGGER", "VIEW")}


def test_ddl_audit_matches_python_reading(spark, base):
    sessions = table(base, "session_samples")
    first = {}
    for m in sorted(table(base, "ddl_messages"), key=lambda m: (m["received_at"], m["message_sequence_number"])):
        if m["message_body"] is None:
            continue
        try:
            root = ET.fromstring(m["message_body"])
        except ET.ParseError:
            continue
        if root.tag != "EVENT_INSTANCE" or root.findtext("EventType") not in KINDS:
            continue
        first.setdefault((m["server_id"], m["queue_order"]), root)
    want = {}
    for (s, q), root in first.items():
        post = dt.datetime.fromisoformat(root.findtext("PostTime"))
        spid = root.findtext("SPID")
        spid = int(spid) if spid is not None else None
        cands = [x for x in sessions if x["server_id"] == s and x["session_id"] == spid and x["snapshot_ts"] <= post]
        host = max(cands, key=lambda x: x["snapshot_ts"])["host_name"] if cands else None
        want[(s, q)] = (post, root.findtext("EventType"), root.findtext("LoginName"), root.findtext("ObjectName"), spid, host)
    t = Tables(spark, base)
    got = {(x.server_id, x.queue_order): (x.post_time, x.event_type, x.login_name, x.object_name, x.spid, x.host_name)
           for x in D.ddl_audit(t.ddl_messages, t.session_samples).collect()}
    assert got == want
