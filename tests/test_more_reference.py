"""Duration reports, approximate aggregates, memory notifications and display forms against Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetwatch.operators import events as E
from fleetwatch.operators import ring as G
from fleetwatch.plans import activity, events
from fleetwatch.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_duration_report_and_quantiles(spark, base):
    st = E.statement_events(Tables(spark, base).xe_events).collect()
    groups = defaultdict(list)
    for r in st:
        if r.database_id is not None and r.database_id > 4 and r.is_system is False and r.duration_us is not None and r.duration_us > 0:
            groups[(r.server_id, r.object_name)].append(r)
    want = {
        k: (min(x.event_ts for x in v), max(x.event_ts for x in v), min(x.duration_us for x in v), max(x.duration_us for x in v),
            int(sum(x.duration_us for x in v) / len(v)), len(v))
        for k, v in groups.items()
    }
    got = {(r.server_id, r.object_name): (r.first_ts, r.last_ts, r.min_duration_us, r.max_duration_us, r.avg_duration_us, r.executions)
           for r in events.statement_duration_report(spark, base).collect()}
    assert got == want

    by_kind = defaultdict(list)
    for r in st:
        if r.duration_us is not None:
            by_kind[(r.server_id, r.event_name)].append(r.duration_us)
    for r in events.statement_duration_quantiles(spark, base).collect():
        values = sorted(by_kind[(r.server_id, r.event_name)])
        n = len(values)
        assert r.executions == n
        for q, v in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_error_hosts_within_tolerance(spark, base):
    errors = E.error_events(Tables(spark, base).xe_events).collect()
    hosts, counts = defaultdict(set), defaultdict(int)
    for e in errors:
        counts[e.error_number] += 1
        if e.client_hostname is not None:
            hosts[e.error_number].add((e.server_id, e.client_hostname))
    for r in events.error_hosts_approx(spark, base).collect():
        assert r.error_count == counts[r.error_number]
        exact = len(hosts[r.error_number])
        assert abs(r.approx_hosts - exact) <= 0.05 * exact


def test_memory_notifications(spark, base):
    ticks = {}
    low = {}
    for s in pq.read_table(os.path.join(base, "server_samples.parquet")).to_pylist():
        ticks[(s["server_id"], s["snapshot_ts"])] = s["ms_ticks"]
        mb = s["total_physical_kb"] // 1024
        low[(s["server_id"], s["snapshot_ts"])] = s["low_memory_threshold_mb"] if s["low_memory_threshold_mb"] is not None else (32 if mb <= 4096 else 64)
    want = {}
    for r in sorted(pq.read_table(os.path.join(base, "ring_records.parquet")).to_pylist(), key=lambda r: r["snapshot_ts"]):
        k = (r["server_id"], r["snapshot_ts"])
        if r["ring_buffer_type"] != "RING_BUFFER_RESOURCE_MONITOR" or k not in ticks:
            continue
        try:
            root = ET.fromstring(r["record"])
        except ET.ParseError:
            continue
        note = root.findtext("ResourceMonitor/Notification")
        key = (r["server_id"], r["timestamp"], note)
        if key in want:
            continue
        when = r["snapshot_ts"] - dt.timedelta(milliseconds=ticks[k] - r["timestamp"])
        mem = root.find("MemoryRecord")
        want[key] = (when, int(mem.findtext("TotalPhysicalMemory")) // 1024, int(mem.findtext("AvailableVirtualAddressSpace")) // 1024, low[k], 3 * low[k])
    t = Tables(spark, base)
    got = {(r.server_id, r.timestamp, r.notification): (r.event_time, r.total_physical_mb, r.available_virtual_mb, r.low_threshold_mb, r.high_threshold_mb)
           for r in G.memory_notifications(t.ring_records, t.server_samples).collect()}
    assert got == want


def test_format_activity(spark, base):
    act = {(r.server_id, r.snapshot_ts, r.session_id, r.request_id): r for r in activity.session_activity(spark, base).collect()}
    widths = defaultdict(int)
    for k, r in act.items():
        widths[k[:2]] = max(widths[k[:2]], len(str(r.elapsed_ms // 86400000)))
    for r in activity.format_activity(spark, base).collect():
        a = act[(r.server_id, r.snapshot_ts, r.session_id, r.request_id)]
        ms = a.elapsed_ms
        days = str(ms // 86400000).zfill(max(widths[(r.server_id, r.snapshot_ts)], 2))
        assert r.elapsed_text == f"{days} {ms // 3600000 % 24:02d}:{ms // 60000 % 60:02d}:{ms // 1000 % 60:02d}.{ms % 1000:03d}"
        assert r.reads_text == (None if a.reads is None else f"{a.reads:,}".rjust(19))
        assert r.request_id_text == (None if a.request_id is None else str(a.request_id))
