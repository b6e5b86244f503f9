"""Chain heads, deadlock report and error report against Python on the real tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetwatch.plans import activity, events
from tests.conftest import data_dir
from tests.test_statements_reference import cut


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def test_head_blockers(spark, base):
    edges = defaultdict(set)
    for r in table(base, "request_samples"):
        b = r["blocking_session_id"]
        if b is not None and b > 0 and b != r["session_id"]:
            edges[(r["server_id"], r["snapshot_ts"], r["session_id"])].add(b)
    want = {}
    for (s, t, x), targets in edges.items():
        cur, seen, depth = x, {x}, 0
        while (s, t, cur) in edges:
            cur = min(edges[(s, t, cur)])
            depth += 1
            if cur in seen:
                want[(s, t, x)] = (None, None, True)
                break
            seen.add(cur)
        else:
            want[(s, t, x)] = (cur, depth, False)
    got = {(r.server_id, r.snapshot_ts, r.session_id): (r.head_session_id, r.depth, r.in_cycle) for r in activity.head_blockers(spark, base).collect()}
    assert got == want


JOB = re.compile(r"(?i)^SQLAgent - TSQL JobStep \(Job 0x([0-9a-f]{32})")


def test_deadlock_report(spark, base):
    texts = {(t["server_id"], t["sql_handle"]): t for t in table(base, "sql_texts")}
    names = {}
    for c in sorted(table(base, "database_catalog"), key=lambda c: c["snapshot_ts"]):
        names[(c["server_id"], c["database_id"])] = c["name"]
    frames = events.deadlock_frames(spark, base).collect()
    want = {}
    for f in frames:
        t = texts.get((f.server_id, f.sqlhandle))
        stmt = None
        if t is not None and t["text"] is not None:
            end = f.stmtend
            stmt = cut(t["text"], f.stmtstart, None if end is None or end == -1 else end)
        db = (t["dbid"] if t is not None and t["dbid"] is not None else f.currentdb)
        m = JOB.match(f.clientapp or "")
        job = None
        if m:
            h = m.group(1).lower()
            b = [h[i:i + 2] for i in range(0, 32, 2)]
            job = "".join(b[3::-1]) + "-" + b[5] + b[4] + "-" + b[7] + b[6] + "-" + b[8] + b[9] + "-" + "".join(b[10:])
        want[(f.server_id, f.deadlock_no, f.process_id, f.frame_no)] = (
            stmt, db, names.get((f.server_id, db)), t["objectid"] if t is not None else None, job, f.is_victim,
        )
    got = {(r.server_id, r.deadlock_no, r.process_id, r.frame_no): (r.statement, r.database_id, r.database_name, r.object_id, r.job_id, r.is_victim)
           for r in events.deadlock_report(spark, base).collect()}
    assert got == want


def test_error_report_groups(spark, base):
    enriched = {(r.server_id, r.file_name, r.file_offset): r for r in events.error_enrichment(spark, base).collect()}
    groups = defaultdict(list)
    for e in events.error_events(spark, base).collect():
        if (e.error_number if e.error_number is not None else 0) >= 50000:
            continue
        x = enriched[(e.server_id, e.file_name, e.file_offset)]
        groups[(e.server_id, e.database_id, x.object_id, e.error_number, e.message, e.client_app_name)].append((e, x))

    def lo(vals):
        vals = [v for v in vals if v is not None]
        return (min(vals, key=lambda s: s.encode("utf-8")), max(vals, key=lambda s: s.encode("utf-8"))) if vals else (None, None)

    want = {}
    for k, rows in groups.items():
        st = lo([x.statement for _, x in rows])
        sq = lo([e.sql_text for e, _ in rows])
        want[k] = (len(rows), min(e.event_ts for e, _ in rows), max(e.event_ts for e, _ in rows), *st, *sq)
    got = {(r.server_id, r.database_id, r.object_id, r.error_number, r.message, r.client_app_name):
           (r.error_count, r.first_ts, r.last_ts, r.min_statement, r.max_statement, r.min_sql_text, r.max_sql_text)
           for r in events.error_report(spark, base).collect()}
    assert got == want
