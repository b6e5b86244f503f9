"""Event jobs against an independent Python reading of the same event documents (ElementTree)."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq

import pytest

from fleetwatch.operators import events as E
from fleetwatch.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def parsed_events(base):
    t = pq.read_table(os.path.join(base, "xe_events.parquet")).to_pylist()
    seen = set()
    out = []
    for r in t:
        key = tuple(sorted((k, str(v)) for k, v in r.items()))
        if key in seen:
            continue
        seen.add(key)
        doc = r["event_data"]
        if doc is None:
            continue
        try:
            root = ET.fromstring(doc.replace("\u0003", "?"))
        except ET.ParseError:
            continue
        if root.tag != "event":
            continue
        out.append((r, root))
    return out


def first(root, kind, name):
    for child in root.findall(kind):
        if child.get("name") == name:
            return child
    return None


def value(root, kind, name):
    c = first(root, kind, name)
    if c is None:
        return None
    v = c.find("value")
    return None if v is None else (v.text or "")


def as_int(v):
    try:
        return int(v.strip()) if v is not None else None
    except ValueError:
        return None


def ts(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)


def test_error_events_match_python_reading(spark, base):
    want = Counter()
    for r, root in parsed_events(base):
        if root.get("name") != "error_reported":
            continue
        stack = first(root, "action", "tsql_stack")
        frame = stack.find("value/frames/frame") if stack is not None else None
        act = value(root, "action", "attach_activity_id")
        want[(
            r["server_id"], r["file_name"], r["file_offset"], ts(root.get("timestamp")),
            as_int(value(root, "data", "error_number")), value(root, "data", "message"),
            value(root, "action", "client_app_name"), as_int(value(root, "action", "database_id")),
            act[:36].lower() if act is not None else None,
            frame.get("handle") if frame is not None else None,
            as_int(frame.get("offsetStart")) if frame is not None else None,
        )] += 1
    got = Counter(
        tuple(x) for x in E.error_events(Tables(spark, base).xe_events).select(
            "server_id", "file_name", "file_offset", "event_ts", "error_number", "message", "client_app_name",
            "database_id", "activity_guid", "frame_handle", "frame_offset_start",
        ).collect()
    )
    assert got == want


def test_statement_events_match_python_reading(spark, base):
    names = set(E.STATEMENT_EVENTS)
    want = Counter()
    for r, root in parsed_events(base):
        name = root.get("name")
        if name not in names:
            continue
        obj = value(root, "data", "object_name")
        stmt = value(root, "data", "batch_text" if name == "sql_batch_completed" else "statement")
        system = value(root, "action", "is_system")
        want[(
            r["server_id"], r["file_offset"], name, as_int(value(root, "data", "duration")), obj if obj else None, stmt,
            value(root, "action", "server_principal_name"), as_int(value(root, "action", "session_id")),
            {"true": True, "false": False}.get((system or "").strip().lower()),
        )] += 1
    got = Counter(
        tuple(x) for x in E.statement_events(Tables(spark, base).xe_events).select(
            "server_id", "file_offset", "event_name", "duration_us", "object_name", "statement", "login_name", "session_id", "is_system",
        ).collect()
    )
    assert got == want


def test_ingest_maps_match_python_reading(spark, base):
    want = Counter()
    for r, root in parsed_events(base):
        data, actions = {}, {}
        for kind, target in (("data", data), ("action", actions)):
            for c in root.findall(kind):
                t = c.find("type")
                if c.get("name") is None or (t is not None and t.get("name") == "xml") or c.get("name") in target:
                    continue
                v = c.find("value")
                target[c.get("name")] = None if v is None else (v.text or "")
        want[(r["server_id"], r["file_offset"], root.get("name"), tuple(sorted(data.items())), tuple(sorted(actions.items())))] += 1
    rows = E.shredded_event_rows(E.shred_events(Tables(spark, base).xe_events)).collect()
    got = Counter((x.server_id, x.file_offset, x.event_name, tuple(sorted(x.data.items())), tuple(sorted(x.actions.items()))) for x in rows)
    assert got == want


def test_hourly_counts_overview_and_timeline(spark, base):
    events = parsed_events(base)
    hours = Counter()
    per_server = {}
    for r, root in events:
        when = ts(root.get("timestamp")).replace(minute=0, second=0, microsecond=0)
        name = root.get("name")
        kind = "e" if name == "error_reported" else "s" if name in E.STATEMENT_EVENTS else "d" if name == "xml_deadlock_report" else None
        hours[(r["server_id"], when, kind)] += 1
        if name == "error_reported":
            n, t0 = per_server.get(r["server_id"], (0, None))
            t = ts(root.get("timestamp"))
            per_server[r["server_id"]] = (n + 1, t if t0 is None or t < t0 else t0)
    got = {(x.server_id, x.hour_start): (x.errors, x.statements, x.deadlocks) for x in E.hourly_event_counts(Tables(spark, base).xe_events).collect()}
    keys = {(s, h) for s, h, _ in hours}
    want = {k: (hours[(*k, "e")], hours[(*k, "s")], hours[(*k, "d")]) for k in keys}
    assert got == want
    errors = E.error_events(Tables(spark, base).xe_events)
    assert {x.server_id: (x.error_count, x.first_error_ts) for x in E.error_overview(errors).collect()} == per_server


def test_latest_deadlocks_and_frames_match_python_reading(spark, base):
    reports = []
    for r, root in parsed_events(base):
        if root.get("name") != "xml_deadlock_report":
            continue
        rep = first(root, "data", "xml_report").find("value/deadlock")
        reports.append((r["server_id"], ts(root.get("timestamp")), r["file_name"], r["file_offset"], rep))
    ranked = {}
    for s in {x[0] for x in reports}:
        mine = sorted([x for x in reports if x[0] == s], key=lambda x: (x[1], x[2], x[3]), reverse=True)[:50]
        for i, x in enumerate(mine, 1):
            ranked[(s, i)] = x
    got = {(x.server_id, x.deadlock_no): (x.file_offset, x.process_count, x.victim_count) for x in E.latest_deadlocks(Tables(spark, base).xe_events).collect()}
    want = {k: (x[3], len(x[4].findall("process-list/process")), len(x[4].findall("victim-list/victimProcess"))) for k, x in ranked.items()}
    assert got == want
    frames = Counter()
    for (s, no), x in ranked.items():
        victims = {v.get("id") for v in x[4].findall("victim-list/victimProcess")}
        for p in x[4].findall("process-list/process"):
            for i, f in enumerate(p.findall("executionStack/frame"), 1):
                frames[(s, no, p.get("id"), i, p.get("id") in victims, f.get("sqlhandle"), as_int(f.get("stmtstart")))] += 1
    got_frames = Counter(
        (x.server_id, x.deadlock_no, x.process_id, x.frame_no, x.is_victim, x.sqlhandle, x.stmtstart)
        for x in E.deadlock_frames(E.latest_deadlock_reports(Tables(spark, base).xe_events, 50)).collect()
    )
    assert got_frames == frames
