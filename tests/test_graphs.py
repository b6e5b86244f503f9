"""Blocking-graph jobs against a plain walk over random wait-for graphs (with cycles)."""

from __future__ import annotations

import datetime as dt
import random

from fleetwatch.operators import blocking as B
from tests.rows import frame

TS = dt.datetime(2026, 12, 7, 1, 0)


def random_graph(seed: int, n: int = 14):
    rnd = random.Random(seed)
    sessions = list(range(51, 51 + n))
    requests = []
    for s in sessions:
        for rid in range(rnd.choice([0, 1, 1, 2])):
            b = rnd.choice([0, 0, s, -2, 999] + sessions)  # none, self, special id, absent session, real blocker
            requests.append((s, rid, b))
    return sessions, requests


def tables(spark, sessions, requests):
    s = frame(spark, "session_samples", [{"server_id": 1, "snapshot_ts": TS, "session_id": x} for x in sessions])
    r = frame(spark, "request_samples", [
        {"server_id": 1, "snapshot_ts": TS, "session_id": x, "request_id": rid, "blocking_session_id": b} for x, rid, b in requests
    ])
    return s, r


def edges_of(requests):
    out = {}
    for s, _, b in requests:
        if b > 0 and b != s:
            out.setdefault(s, set()).add(b)
    return out


def test_block_leaders_and_heads_match_walk(spark):
    for seed in range(3):
        sessions, requests = random_graph(seed)
        s, r = tables(spark, sessions, requests)
        edges = edges_of(requests)

        def reach(x):
            seen, todo = set(), [x]
            while todo:
                for y in edges.get(todo.pop(), ()):
                    if y not in seen:
                        seen.add(y)
                        todo.append(y)
            return seen

        want = {x: sum(1 for y in set(edges) | set(sessions) if y != x and x in reach(y)) for x in sessions}
        got = {row.session_id: row.blocked_count for row in B.block_leaders(s, r).collect()}
        assert got == want, seed

        heads = {}
        for x in edges:
            cur, seen, depth = x, {x}, 0
            while cur in edges:
                cur = min(edges[cur])
                depth += 1
                if cur in seen:
                    heads[x] = (None, None, True)
                    break
                seen.add(cur)
            else:
                heads[x] = (cur, depth, False)
        got_heads = {row.session_id: (row.head_session_id, row.depth, row.in_cycle) for row in B.head_blockers(r).collect()}
        assert got_heads == heads, seed


def test_include_blockers_adds_transitive_present_blockers(spark):
    sessions = [51, 52, 53, 54, 55]
    # 51 -> 52 -> 53 -> 51 (cycle), 54 -> 999 (absent), 55 alone
    requests = [(51, 0, 52), (52, 0, 53), (53, 0, 51), (54, 0, 999), (55, 0, 0)]
    s, r = tables(spark, sessions, requests)
    selected = s.filter("session_id in (51, 54)")
    got = {(row.session_id, row.added) for row in B.include_blockers(selected, s, r).collect()}
    assert got == {(51, False), (54, False), (52, True), (53, True)}


def test_wait_resource_labels(spark):
    from fleetwatch.operators.activity import wait_resource_labels

    # Made-up wait rows covering each kind of resource text.
    waits = frame(spark, "waiting_samples", [
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0x1", "session_id": 60, "wait_type": "PAGELATCH_UP", "resource_description": "7:1:8088"},
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0x2", "session_id": 61, "wait_type": "CXPACKET", "resource_description": "exchangeEvent id=Pipe1 nodeId=4 tid=2"},
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0x3", "session_id": 62, "wait_type": "LCK_M_IS", "resource_description": "objectlock lockPartition=0 objid=99 subresource=FULL dbid=7 id=lock1 mode=IS"},
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0x4", "session_id": 63, "wait_type": "OLEDB", "resource_description": "RemoteServer=LNK_A"},
        {"server_id": 1, "snapshot_ts": TS, "waiting_task_address": "0x5", "session_id": 64, "wait_type": "THREADPOOL", "resource_description": "threadpool id=scheduler1"},
    ])
    catalog = frame(spark, "database_catalog", [{"server_id": 1, "snapshot_ts": TS, "database_id": 7, "name": "Sales"}])
    got = {r.session_id: r.resource_label for r in wait_resource_labels(waits, catalog).collect()}
    assert got == {60: "Sales:1:8088 (PFS)", 61: "exchange node 4", 62: "objectlock Sales 99", 63: "remote LNK_A", 64: "threadpool"}


def test_waiting_sessions_of_long_chains_and_cycles():
    n = 5000
    chain = [(i, i + 1) for i in range(n)]
    assert B.waiting_sessions(chain) == {i: i for i in range(n + 1)}
    # a ring of n sessions that the chain leads into, and one session that the ring waits on
    ring = [(n + i, n + (i + 1) % n) for i in range(n)]
    counts = B.waiting_sessions([*chain, *ring, (n, -1)])
    assert counts[0] == 0 and counts[n - 1] == n - 1
    assert {counts[n + i] for i in range(n)} == {2 * n - 1} and counts[-1] == 2 * n
    assert B.waiting_sessions([]) == {}
