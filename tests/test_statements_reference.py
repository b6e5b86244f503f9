"""Statement slicing jobs against Python slicing of the UTF-16 encoding of the same texts."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from fleetwatch.plans import activity, events, health
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def texts(base):
    return {(t["server_id"], t["sql_handle"]): t["text"] for t in table(base, "sql_texts")}


def units(text):
    b = text.encode("utf-16-le", "surrogatepass")
    return [b[i:i + 2] for i in range(0, len(b), 2)]


def join_units(us):
    return b"".join(us).decode("utf-16-le", "replace")


def cut(text, start, end):
    """Code units holding bytes start..end (end None: to the end)."""
    us = units(text)
    first = max(start or 0, 0) // 2
    last = len(us) - 1 if end is None else end // 2
    return join_units(us[first:last + 1])


def running(text, s, e):
    if text is None:
        return None
    s = 0 if s is None else s
    e = -1 if e is None else e
    us = units(text)
    end_units = 0 if e == -1 else e // 2
    if len(us) < end_units + 1:
        return text
    if s > 0 and s // 2 >= 1 and re.fullmatch(r"[a-zA-Z0-9]{2}", join_units(us[s // 2 - 1:s // 2 + 1]) or ""):
        return text
    if s == 0:
        return re.sub(r"^[ \t\n\r\x0b\f]+|[ \t\n\r\x0b\f]+$", "", text)
    return cut(text, s, None if e == -1 else e)


def test_statement_text(spark, base):
    tx = texts(base)
    want = {}
    for r in table(base, "request_samples"):
        if r["sql_handle"] is None:
            continue
        t = tx.get((r["server_id"], r["sql_handle"]))
        want[(r["server_id"], r["snapshot_ts"], r["session_id"], r["request_id"])] = running(t, r["statement_start_offset"], r["statement_end_offset"])
    got = {(x.server_id, x.snapshot_ts, x.session_id, x.request_id): x.sql_text for x in activity.statement_text(spark, base).collect()}
    assert got == want


def test_query_stats_statement(spark, base):
    tx = texts(base)
    want = {}
    for r in table(base, "cache_stats"):
        if r["kind"] != "statement":
            continue
        t = tx.get((r["server_id"], r["sql_handle"]))
        e = r["statement_end_offset"]
        stmt = None if t is None else cut(t, r["statement_start_offset"], None if e == -1 else e)
        want[(r["server_id"], r["snapshot_ts"], r["sql_handle"], r["statement_start_offset"], r["statement_end_offset"])] = stmt
    got = {(x.server_id, x.snapshot_ts, x.sql_handle, x.statement_start_offset, x.statement_end_offset): x.statement
           for x in health.query_stats(spark, base).collect()}
    assert got == want


def test_error_enrichment_statement(spark, base):
    tx = texts(base)
    errors = events.error_events(spark, base).select("server_id", "file_name", "file_offset", "frame_handle", "frame_offset_start", "frame_offset_end").collect()
    want = {}
    for e in errors:
        t = tx.get((e.server_id, e.frame_handle))
        end = e.frame_offset_end
        stmt = None if t is None else join_units(units(cut(t, e.frame_offset_start, end if end is not None and end > 0 else None))[:4000])
        want[(e.server_id, e.file_name, e.file_offset)] = stmt
    got = {(x.server_id, x.file_name, x.file_offset): x.statement for x in events.error_enrichment(spark, base).collect()}
    assert got == want


def test_export_spreadsheet_mode(spark, base):
    from fleetwatch.operators.activity import export_report
    from fleetwatch.sources.tables import Tables

    def clean(text):
        if text is None:
            return None
        out = "".join("?" if (1 <= ord(c) <= 31 and c not in "\t\n\r") else c for c in text).replace("\x00", "")
        out = out.replace("\r", " ").replace("\n", " ")
        return out.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"')

    want = {(r["server_id"], r["snapshot_ts"], r["session_id"]): clean(r["input_buffer"]) for r in table(base, "session_samples")}
    got = {(r.server_id, r.snapshot_ts, r.session_id): r.input_buffer_clean
           for r in export_report(Tables(spark, base).session_samples, spreadsheet=True).collect()}
    assert got == want
