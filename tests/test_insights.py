"""Drift, schema changes, fingerprints, incidents, blocking causes and deadlock patterns. All rows are made up, but for the tables' own events."""

from __future__ import annotations

import random
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from fleetwatch.plans import insights as jobs
from tests.conftest import data_dir
from tests.rows import frame

T = datetime(2026, 12, 7, 12)


def scanned(statement: str) -> str:
    """The fingerprint by reading the statement sign by sign."""
    out, i, n = "", 0, len(statement)

    def in_name(at: int) -> bool:
        return at >= 0 and (statement[at].isalnum() or statement[at] in "_@#$")

    strings = []
    while i < n:
        start = i
        if statement[i] in "Nn" and i + 1 < n and statement[i + 1] == "'" and not in_name(i - 1):
            i += 1
        if statement[i] == "'":
            i += 1
            while i < n and (statement[i] != "'" or statement[i + 1 : i + 2] == "'"):
                i += 2 if statement[i] == "'" else 1
            i += 1
            strings.append("?")
        else:
            i = start + 1
            strings.append(statement[start])
    statement, i = "".join(strings), 0
    n = len(statement)
    while i < n:
        if statement[i] in "0123456789" and not in_name(i - 1):
            end = i
            if statement[i : i + 2].lower() == "0x" and statement[i + 2 : i + 3] in set("0123456789abcdefABCDEF"):
                end = i + 2
                while end < n and statement[end] in "0123456789abcdefABCDEF":
                    end += 1
            else:
                while end < n and statement[end] in "0123456789":
                    end += 1
                if statement[end : end + 1] == "." and statement[end + 1 : end + 2] in set("0123456789"):
                    end += 1
                    while end < n and statement[end] in "0123456789":
                        end += 1
            out, i = out + "?", end
        else:
            out, i = out + statement[i], i + 1
    text = " ".join(out.split())
    for _ in range(len(text)):
        shorter = text
        for comma in (" , ", ", ", " ,", ","):
            shorter = shorter.replace(f"?{comma}?", "?")
        if shorter == text:
            break
        text = shorter
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_deadlock_patterns_equal_a_reading_of_the_events(spark):
    base = data_dir("odd")
    rows = spark.read.parquet(f"{base}/xe_events.parquet").where("object_name = 'xml_deadlock_report'").distinct().collect()
    groups = defaultdict(list)
    for row in rows:
        try:
            event = ET.fromstring((row.event_data or "").replace("\x03", "?"))
        except ET.ParseError:
            continue
        processes = event.findall(".//process-list/process")
        groups[tuple(sorted({x.get("objectname") for x in event.findall(".//resource-list/*")} - {None}, key=str.encode))].append((
            row.server_id, len(event.findall(".//victim-list/victimProcess")), len(processes), [int(p.get("waittime")) for p in processes if p.get("waittime")],
            {f.get("procname") for f in event.findall(".//frame")} - {None, "adhoc"},
        ))
    want = Counter()
    for objects, reports in groups.items():
        servers, victims, most, waits, called = zip(*reports)
        want[(objects, len(reports), len(set(servers)), sum(victims), max(most), max(sum(waits, []), default=None), tuple(sorted(set().union(*called), key=str.encode)))] += 1
    got = jobs.deadlock_patterns(spark, base).collect()
    assert Counter((tuple(r.objects), r.deadlocks, r.servers, r.victims, r.max_processes, r.max_wait_ms, tuple(r.procedures)) for r in got) == want
