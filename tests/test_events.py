"""Event-file shredding, errors, statements and deadlocks on hand-built event rows.

All event documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetwatch.operators import events as E
from tests.rows import frame


def data(name, value, typ="unicode_string", text=None):
    t = f"<text>{text}</text>" if text is not None else ""
    return f'<data name="{name}"><type name="{typ}" package="package0"/><value>{value}</value>{t}</data>'


def action(name, value, typ="unicode_string"):
    return f'<action name="{name}" package="sqlserver"><type name="{typ}" package="package0"/><value>{value}</value></action>'


def event(name, ts, *children):
    return f'<event name="{name}" package="sqlserver" timestamp="{ts}">{"".join(children)}</event>'


STACK = '<frames><frame level="1" handle="0x0200AB" line="2" offsetStart="4" offsetEnd="9"/><frame level="2" handle="0x0200CD" line="1" offsetStart="0" offsetEnd="-1"/></frames>'

ERR = event(
    "error_reported", "2026-12-07T01:00:00.123456Z",
    data("error_number", "208", "int32"), data("severity", "16", "int32"), data("state", " 1 ", "int32"),
    data("message", "Invalid object name &apos;dbo.T&apos;."),
    data("category", "2", "error_category", text="SERVER"),
    data("error_number", "999", "int32"),
    action("client_app_name", "app\u0003one"), action("database_id", "7", "uint16"),
    action("sql_text", "SELECT * FROM dbo.T"), action("tsql_stack", STACK, "xml"),
    action("attach_activity_id", "58F18D90-360A-6E51-4E3F-15B93E7B76D7-12"),
)


def xe(spark, rows):
    return frame(spark, "xe_events", [
        {"server_id": s, "object_name": n, "file_name": f, "file_offset": o, "event_data": d} for s, n, f, o, d in rows
    ])


def test_ingest_shreds_cleans_quarantines_and_dedups(spark):
    broken = ERR[:-20]
    raw = xe(spark, [
        (1, "error_reported", "a.xel", 10, ERR),
        (1, "error_reported", "a.xel", 10, ERR),  # exact repeat from an overlapping read
        (1, "error_reported", "a.xel", 20, broken),
        (2, "error_reported", "b.xel", 10, "<other/>"),
        (2, "error_reported", "b.xel", 20, None),
    ])
    shredded = E.shred_events(raw)
    rows = E.shredded_event_rows(shredded).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.event_ts == dt.datetime(2026, 12, 7, 1, 0, 0, 123456)
    assert r.data["error_number"] == "208"  # first of a repeated name
    assert r.data["state"] == " 1 "
    assert r.data["message"] == "Invalid object name 'dbo.T'."
    assert r.data_text == {"category": "SERVER"}
    assert "tsql_stack" not in r.actions
    assert r.actions["client_app_name"] == "app?one"
    bad = {(q.server_id, q.file_offset) for q in E.quarantine(shredded).collect()}
    assert bad == {(1, 20), (2, 10), (2, 20)}


def test_error_events_fields(spark):
    raw = xe(spark, [(1, "error_reported", "a.xel", 10, ERR), (1, "error_reported", "a.xel", 10, ERR)])
    rows = E.error_events(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.error_number, r.severity, r.state, r.database_id) == (208, 16, 1, 7)
    assert r.category == "SERVER"
    assert r.activity_guid == "58f18d90-360a-6e51-4e3f-15b93e7b76d7"
    assert r.activity_sequence == 12
    assert (r.frame_handle, r.frame_offset_start, r.frame_offset_end) == ("0x0200AB", 4, 9)


def test_error_enrichment_and_summary(spark):
    raw = xe(spark, [(1, "error_reported", "a.xel", 10, ERR), (1, "error_reported", "a.xel", 30, ERR.replace("01:00:00", "02:00:00"))])
    texts = frame(spark, "sql_texts", [
        {"server_id": 1, "sql_handle": "0x0200AB", "dbid": 7, "objectid": -55, "encrypted": False, "text": "ab🚚cdefgh"},
        {"server_id": 1, "sql_handle": "0x0200AB", "dbid": 7, "objectid": -55, "encrypted": False, "text": "ab🚚cdefgh"},
    ])
    catalog = frame(spark, "database_catalog", [{"server_id": 1, "snapshot_ts": dt.datetime(2026, 12, 7), "database_id": 7, "name": "Sales"}])
    enriched = E.enrich_errors(E.error_events(raw), texts, catalog)
    rows = enriched.collect()
    assert {r.statement for r in rows} == {"🚚c"}
    assert {(r.object_id, r.database_name) for r in rows} == {(55, "Sales")}
    summary = E.error_summary(enriched).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s.error_count == 2 and s.first_ts.hour == 1 and s.last_ts.hour == 2


def test_noise_filter_and_timeline(spark):
    def err(num, minute):
        return event("error_reported", f"2026-12-07T03:{minute:02d}:00Z", data("error_number", str(num), "int32"))

    raw = xe(spark, [
        (1, "error_reported", "f", 1, err(5701, 1)), (1, "error_reported", "f", 2, err(208, 2)),
        (1, "error_reported", "f", 3, err(50001, 3)), (1, "error_reported", "f", 4, event("error_reported", "2026-12-07T03:00:00Z")),
        (1, "error_reported", "f", 5, err(208, 2)),
    ])
    errors = E.error_events(raw)
    kept = sorted(r.error_number for r in E.filter_error_noise(errors).collect())
    assert kept == [208, 208]
    timeline = [(r.seq, r.error_number) for r in E.error_timeline(errors).orderBy("seq").collect()]
    assert timeline == [(1, None), (2, 5701), (3, 208), (4, 208)]


def test_statement_events_read_by_name(spark):
    stmt = event(
        "sql_batch_completed", "2026-12-07T05:00:00Z",
        data("duration", "120", "uint64"), data("object_name", ""), data("batch_text", "EXEC p &amp; q"),
        action("is_system", "false", "boolean"), action("database_id", "9", "uint16"),
    )
    rows = E.statement_events(xe(spark, [(1, "sql_batch_completed", "d", 1, stmt)])).collect()
    r = rows[0]
    assert (r.duration_us, r.object_name, r.statement, r.is_system, r.database_id) == (120, None, "EXEC p & q", False, 9)
    assert r.cpu_time_us is None


DEADLOCK = (
    '<deadlock><victim-list><victimProcess id="p1"/><victimProcess id="p2"/></victim-list><process-list>'
    '<process id="p1" spid="51" clientapp="SQLAgent - TSQL JobStep (Job 0x0102030405060708090A0B0C0D0E0F10 : Step 2)" '
    'hostname="H1" loginname="L1" currentdb="6" lasttranstarted="2026-12-07T00:40:50.365"><executionStack>'
    '<frame procname="db.dbo.p" line="3" stmtstart="2" stmtend="5" sqlhandle="0x03AA"/>'
    '<frame procname="adhoc" line="1" sqlhandle="0x02BB"/></executionStack><inputbuf>x</inputbuf></process>'
    '<process id="p2" spid="52" currentdb="6"><executionStack/></process>'
    '<process id="p3" spid="53" currentdb="7"><executionStack><frame procname="q" line="1" stmtstart="0" stmtend="-1" sqlhandle="0x03AA"/></executionStack></process>'
    '</process-list><resource-list><pagelock objectname="db.dbo.A" id="l1"/><keylock objectname="db.dbo.K" indexname="PK_K"/>'
    '<keylock objectname="db.dbo.Z" indexname="PK_Z"/></resource-list></deadlock>'
)


def test_deadlock_frames_and_report(spark):
    def report(ts):
        return event("xml_deadlock_report", ts, data("xml_report", DEADLOCK, "xml"))

    raw = xe(spark, [
        (1, "xml_deadlock_report", "d", 1, report("2026-12-07T01:00:00Z")),
        (1, "xml_deadlock_report", "d", 2, report("2026-12-07T02:00:00Z")),
    ])
    latest = {(r.deadlock_no, r.file_offset, r.process_count, r.victim_count) for r in E.latest_deadlocks(raw, n=1).collect()}
    assert latest == {(1, 2, 3, 2)}
    frames = E.deadlock_frames(E.latest_deadlock_reports(raw, 50)).collect()
    assert len(frames) == 6
    f = [r for r in frames if r.deadlock_no == 1 and r.process_id == "p1" and r.frame_no == 1][0]
    assert (f.spid, f.is_victim, f.stmtstart, f.stmtend, f.currentdb) == (51, True, 2, 5, 6)
    assert (f.pagelock_object, f.keylock_object, f.keylock_index) == ("db.dbo.A", "db.dbo.K", "PK_K")
    assert f.lasttranstarted == dt.datetime(2026, 12, 7, 0, 40, 50, 365000)
    p3 = [r for r in frames if r.process_id == "p3"][0]
    assert p3.is_victim is False
    texts = frame(spark, "sql_texts", [{"server_id": 1, "sql_handle": "0x03AA", "dbid": 9, "objectid": 77, "encrypted": False, "text": "abcdefgh"}])
    catalog = frame(spark, "database_catalog", [{"server_id": 1, "snapshot_ts": dt.datetime(2026, 12, 7), "database_id": 9, "name": "Nine"}])
    summary = E.deadlock_summary(E.deadlock_frames(E.latest_deadlock_reports(raw, 50)), texts, catalog, deadlock_no=1).collect()
    assert len(summary) == 3
    by = {(r.process_id, r.frame_no): r for r in summary}
    assert by[("p1", 1)].statement == "bc"
    assert by[("p1", 1)].job_id == "04030201-0605-0807-090a-0b0c0d0e0f10" and by[("p1", 1)].step_id == 2
    assert (by[("p1", 1)].database_id, by[("p1", 1)].database_name, by[("p1", 1)].object_id) == (9, "Nine", 77)
    assert by[("p1", 2)].statement is None and by[("p1", 2)].database_id == 6
    assert by[("p3", 1)].statement == "abcdefgh"
    counts = E.deadlock_counts(E.deadlock_summary(E.deadlock_frames(E.latest_deadlock_reports(raw, 50)), texts, catalog)).collect()
    c = [r for r in counts if r.object_id == 77 and r.is_victim][0]
    assert (c.frame_count, c.deadlock_count) == (2, 2)
