"""Blocking graphs: who waits on whom, chain heads, transitive blockers.

Wait-for edges run from a request's session to its ``blocking_session_id``
(when above 0 and not itself) inside one server snapshot. A server has at most
32,767 connections, so the edges of one snapshot always fit a task: transitive
blockers are found in one pass with a group per snapshot. Chain heads take
joins that double the distance covered each round, with lineage cut by a
reliable checkpoint.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.common import K, distinct_requests, distinct_sessions
from fleetwatch.sources.tables import checkpoint_root

S = K + ["session_id"]


def wait_edges(requests: DataFrame) -> DataFrame:
    """Distinct wait-for edges (server_id, snapshot_ts, session_id -> blocker_id)."""
    b = F.col("blocking_session_id")
    return (
        requests.filter((b > 0) & (b != F.col("session_id")))
        .select(*K, "session_id", b.alias("blocker_id"))
        .distinct()
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a loop state in the checkpoint folder to keep plans short."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _snapshot_rows(snapshot: tuple, **columns: list) -> pa.Table:
    """Rows of one snapshot; ``snapshot`` holds its key values as Arrow scalars."""
    n = len(next(iter(columns.values())))
    keys = {k: pa.repeat(v, n) for k, v in zip(K, snapshot)}
    return pa.table(keys | {name: pa.array(values, pa.int64()) for name, values in columns.items()})


def include_blockers(selected: DataFrame, sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """The selected sessions plus every direct and transitive blocker with a session row.

    ``added`` is true for sessions that only the blocking chains brought in.
    Chains are not followed through sessions without a row.
    """
    chosen = selected.select(*S).distinct()
    present = sessions.select(*K, F.col("session_id").alias("blocker_id")).distinct()
    edges = wait_edges(requests).join(present, K + ["blocker_id"], "left_semi")

    def blockers(snapshot: tuple, chosen_rows: pa.Table, edge_rows: pa.Table) -> pa.Table:
        waits_on = defaultdict(list)
        for session, blocker in zip(edge_rows["session_id"].to_pylist(), edge_rows["blocker_id"].to_pylist()):
            waits_on[session].append(blocker)
        todo = chosen_rows["session_id"].to_pylist()
        seen, added = set(todo), []
        while todo:
            new = set(waits_on[todo.pop()]) - seen
            seen |= new
            todo += new
            added += new
        return _snapshot_rows(snapshot, session_id=added)

    kinds = dict(edges.dtypes)
    found = chosen.groupBy(*K).cogroup(edges.groupBy(*K)).applyInArrow(
        blockers, ", ".join(f"{k} {kinds[k]}" for k in K) + ", session_id bigint"
    )
    return chosen.withColumn("added", F.lit(False)).unionByName(found.withColumn("added", F.lit(True)))


def waiting_sessions(edges: list[tuple[int, int]]) -> dict[int, int]:
    """How many other sessions wait on each session, directly or down the chain, given (session, blocker) pairs.

    The waiting sessions of each are a set of bits that is passed on to its
    blockers: sessions that nobody waits on go first, and inside cycles the
    sets are passed on until none grows.
    """
    blockers, direct = defaultdict(list), defaultdict(int)
    for session, blocker in edges:
        blockers[session].append(blocker)
        direct[blocker] += 1
    bit = {s: 1 << i for i, s in enumerate({*blockers, *direct})}
    order = [s for s in bit if not direct[s]]
    for s in order:
        for b in blockers[s]:
            direct[b] -= 1
            if not direct[b]:
                order.append(b)
    waiting = dict.fromkeys(bit, 0)
    todo = deque(dict.fromkeys([*order, *bit]))
    queued = set(todo)
    while todo:
        s = todo.popleft()
        queued.remove(s)
        for b in blockers[s]:
            more = waiting[b] | waiting[s] | bit[s]
            if more != waiting[b]:
                waiting[b] = more
                if b not in queued:
                    queued.add(b)
                    todo.append(b)
    return {s: (w & ~bit[s]).bit_count() for s, w in waiting.items()}


def block_leaders(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each session, how many other sessions wait on it directly or down the chain.

    Members of a cycle count each other and everything that waits on them.
    Sessions with several requests count once.
    """

    def count(snapshot: tuple, rows: pa.Table) -> pa.Table:
        counts = waiting_sessions(list(zip(rows["session_id"].to_pylist(), rows["blocker_id"].to_pylist())))
        return _snapshot_rows(snapshot, session_id=list(counts), blocked_count=list(counts.values()))

    edges = wait_edges(requests)
    kinds = dict(edges.dtypes)
    counts = edges.groupBy(*K).applyInArrow(
        count, ", ".join(f"{k} {kinds[k]}" for k in K) + ", session_id bigint, blocked_count bigint"
    )
    nodes = sessions.select(*S).distinct()
    return nodes.join(counts, S, "left").select(*S, F.coalesce("blocked_count", F.lit(0)).cast("bigint").alias("blocked_count"))


def head_blockers(requests: DataFrame) -> DataFrame:
    """For each blocked session, the head of its chain and the chain length.

    Each session follows its lowest blocker. Pointer jumping doubles the
    distance covered per round; walks that never reach a session without an
    outgoing edge are in (or lead into) a cycle and get NULL head and depth.
    """
    nxt = wait_edges(requests).groupBy(*S).agg(F.min("blocker_id").alias("target"))
    has_out = nxt.select(*K, F.col("session_id").alias("target"), F.lit(False).alias("_t_open"))
    jump = nxt.withColumn("dist", F.lit(1).cast("bigint"))
    jump = jump.join(has_out, K + ["target"], "left").withColumn("done", F.col("_t_open").isNull()).drop("_t_open")
    jump = _cut(jump)
    resolved = jump.filter("done").count()
    for _ in range(64):
        j = jump.alias("j")
        t = jump.alias("t")
        cond = [
            F.col("j.server_id") == F.col("t.server_id"),
            F.col("j.snapshot_ts") == F.col("t.snapshot_ts"),
            F.col("j.target") == F.col("t.session_id"),
            ~F.col("j.done"),
        ]
        moved = j.join(t, cond, "left").select(
            F.col("j.server_id").alias("server_id"),
            F.col("j.snapshot_ts").alias("snapshot_ts"),
            F.col("j.session_id").alias("session_id"),
            F.coalesce(F.col("t.target"), F.col("j.target")).alias("target"),
            F.when(F.col("t.session_id").isNotNull(), F.col("j.dist") + F.col("t.dist")).otherwise(F.col("j.dist")).alias("dist"),
            F.coalesce(F.col("t.done"), F.col("j.done")).alias("done"),
        )
        jump = _cut(moved)
        now = jump.filter("done").count()
        if now == resolved:
            break
        resolved = now
    done = F.col("done")
    return jump.select(
        *S,
        F.when(done, F.col("target")).alias("head_session_id"),
        F.when(done, F.col("dist")).alias("depth"),
        (~done).alias("in_cycle"),
    )


def blocking_report(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Sessions that block or are blocked, with direct victim count and head flag."""
    edges = wait_edges(distinct_requests(requests))
    out = edges.groupBy(*S).agg(F.min("blocker_id").alias("blocking_session_id"))
    inc = edges.groupBy(*K, F.col("blocker_id").alias("session_id")).agg(
        F.countDistinct("session_id").alias("direct_blocked_count")
    )
    both = out.join(inc, S, "full_outer").join(sessions.select(*S).distinct(), S, "left_semi")
    cnt = F.coalesce(F.col("direct_blocked_count"), F.lit(0)).cast("bigint")
    blocked = F.col("blocking_session_id").isNotNull()
    return both.select(
        *S, "blocking_session_id", cnt.alias("direct_blocked_count"),
        (cnt > 0).alias("is_blocker"), blocked.alias("is_blocked"), ((cnt > 0) & ~blocked).alias("is_head"),
    )


def _blocker_kind(blocker: Column) -> Column:
    return (
        F.when(blocker == -2, "orphaned").when(blocker == -3, "deferred").when(blocker == -4, "latch").otherwise("session")
    )


def waiter_blocker_pairs(waits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each waiting task beside the session blocking it."""
    w = waits.filter(
        F.col("session_id").isNotNull() & F.col("blocking_session_id").isNotNull()
        & (F.col("blocking_session_id") != F.col("session_id"))
    ).dropDuplicates()
    s = distinct_sessions(sessions).select(*S, "login_name", "transaction_isolation_level", "input_buffer")
    waiter = s.select(*K, F.col("session_id").alias("_wid"), F.col("login_name").alias("waiter_login"), F.col("transaction_isolation_level").alias("waiter_isolation"))
    blocker = s.select(
        *K, F.col("session_id").alias("_bid"), F.col("login_name").alias("blocker_login"),
        F.col("transaction_isolation_level").alias("blocker_isolation"), F.col("input_buffer").alias("blocker_text"),
    )
    waiting = w.select(*K, F.col("session_id").alias("_bid")).distinct().withColumn("_waits", F.lit(True))
    j = (
        w.withColumnRenamed("session_id", "_wid").withColumnRenamed("blocking_session_id", "_bid")
        .join(waiter, K + ["_wid"], "left")
        .join(blocker, K + ["_bid"], "left")
        .join(waiting, K + ["_bid"], "left")
    )
    return j.select(
        *K, "waiting_task_address",
        F.col("_wid").alias("waiter_session_id"), F.col("_bid").alias("blocker_session_id"),
        "wait_type", "wait_duration_ms", "resource_description", "waiter_login", "blocker_login",
        "waiter_isolation", "blocker_isolation", "blocker_text",
        F.col("_waits").isNull().alias("is_head_blocker"),
        _blocker_kind(F.col("_bid")).alias("blocker_kind"),
    )


def _int_after(text: Column, key: str) -> Column:
    v = F.regexp_extract(text, rf"(?:^|\s){key}=(\S*)", 1)
    return F.when(text.rlike(rf"(?:^|\s){key}="), v.try_cast("bigint"))


_PAGE_TRIPLE = r"^(\d+):(\d+):(\d+)$"


def longest_wait_per_task(waits: DataFrame) -> DataFrame:
    """Each waiting task's longest wait with page and object ids from its resource text."""
    key = F.struct(
        (-F.col("wait_duration_ms")).alias("d"),
        F.col("blocking_session_id").isNotNull().alias("bn"), F.col("blocking_session_id").alias("b"),
        F.col("blocking_task_address").isNotNull().alias("an"), F.col("blocking_task_address").alias("a"),
    )
    picked = waits.groupBy(*K, "waiting_task_address").agg(
        F.min_by(F.struct("session_id", "wait_type", "wait_duration_ms", "blocking_session_id", "resource_description"), key).alias("w")
    ).select(*K, "waiting_task_address", "w.*")
    desc = F.col("resource_description")
    page = F.coalesce(
        _int_after(desc, "pageid"),
        F.when(desc.rlike(_PAGE_TRIPLE), F.regexp_extract(desc, _PAGE_TRIPLE, 3).try_cast("bigint")),
    )
    return picked.select(
        *K, "waiting_task_address", "session_id", "wait_type", "wait_duration_ms", "blocking_session_id",
        page.alias("page_id"), _int_after(desc, "objid").alias("object_id"),
    )
