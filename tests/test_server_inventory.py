"""Linked servers, triggers, cache sweeps, buffer pool, in-memory use and file growth with the tables' dirty rows. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetwatch.operators import inventory as V
from tests.rows import frame

T = datetime(2026, 12, 7, 12)
AT = {"server_id": 1, "snapshot_ts": T}


def test_linked_servers_without_logins_listed_twice_and_absent(spark):
    def link(i, name, changed=T, linked=True):
        return (i, name, "p", "sql", "host", None, 0, 0, linked, True, True, changed)

    inventory = frame(spark, "server_inventory", [
        {**AT, "snapshot_ts": T - timedelta(hours=6), "linked_servers": [link(0, "me", linked=False), link(9, "dropped since")], "linked_logins": []},
        {**AT, "linked_servers": [link(0, "me", linked=False), link(1, "old"), link(1, "new", T + timedelta(1)), link(2, "bare"), link(2, "bare")],
         "linked_logins": [(1, 0, None, True, None, T), (1, 5, "ann", False, "sa", T), (1, 5, "ann", False, "sa", T)]},
        {**AT, "snapshot_ts": T + timedelta(hours=2)},
        {**AT, "server_id": 2, "linked_servers": [link(0, "me", linked=False)], "linked_logins": []},
    ])
    servers = frame(spark, "server_samples", [{**AT, "server_id": i, "server_name": f"s{i}"} for i in (1, 2, 3)])
    got = V.linked_servers(servers, inventory).collect()
    assert sorted((r.server_id, r.has_links, r.linked_server or "", r.local_login or "", r.remote_name or "") for r in got) == [
        (1, True, "bare", "", ""), (1, True, "new", "ann", "sa"), (1, True, "new", "every other login", ""), (2, False, "", "", ""), (3, False, "", "", ""),
    ]


def test_triggers_in_scope(spark):
    def trigger(database, name, of="OBJECT_OR_COLUMN", on="USER_TABLE", shipped=False, disabled=False, instead=False):
        return (database, 1, name, of, on, "dbo", "t", "SQL_TRIGGER", T, T, shipped, disabled, instead, False)

    triggers = [
        trigger(None, "logon", "SERVER", None), trigger(None, "off", "SERVER", None, disabled=True), trigger(None, "theirs", "SERVER", None, shipped=True),
        trigger(5, "a", instead=True), trigger(5, "b", disabled=True), trigger(5, "on view", on="VIEW"), trigger(5, "ddl", "DATABASE", None), trigger(6, "offline"), trigger(4, "system"),
    ]
    catalog = frame(spark, "database_catalog", [{**AT, "database_id": d, "name": f"d{d}", "state": s} for d, s in ((4, 0), (5, 0), (6, 6))])
    got = V.trigger_inventory(catalog, frame(spark, "server_inventory", [{**AT, "triggers": triggers}, {**AT, "triggers": triggers}])).collect()
    assert sorted((r.level, r.trigger_name, r.database_name, r.behaviour, r.is_disabled) for r in got) == [
        ("server", "logon", None, "AFTER", False), ("table", "a", "d5", "INSTEAD OF", False), ("table", "b", "d5", "AFTER", True),
    ]


def test_clock_hands_of_caches_that_share_a_name(spark):
    def hand(address, rounds, removed, tick=1000):
        return (address, "Plans", "CACHESTORE", 8, None, 2, 1, "HAND_INTERNAL", "SUSPENDED", rounds, removed, 1, 1, tick)

    inventory = frame(spark, "server_inventory", [{**AT, "clock_hands": [hand("0x1", 1, 5), hand("0x2", 3, 9), hand("0x3", 0, 99)]}, {**AT, "server_id": 2, "clock_hands": [hand("0x1", 1, 5)]}])
    got = V.cache_clock_hands(frame(spark, "server_samples", [{**AT, "ms_ticks": 61_000}]), inventory).collect()
    minute_ago = T - timedelta(minutes=1)
    assert sorted((r.server_id, r.pos, r.cache_address, r.last_sweep) for r in got if r.server_id == 1) == [(1, 1, "0x2", minute_ago), (1, 2, "0x1", minute_ago)]
    assert [r.last_sweep for r in got if r.server_id == 2] == [None]


def test_a_page_seen_twice_counts_once(spark):
    def page(file, number, rows, modified=False, database=5, extension=False):
        return {**AT, "database_id": database, "file_id": file, "page_id": number, "row_count": rows, "free_space_in_bytes": 100 * rows, "is_modified": modified, "numa_node": 0, "is_in_bpool_extension": extension, "read_microsec": 10}

    pages = [page(1, 1, 4), page(1, 1, 4), page(1, 1, 2, True), page(2, 1, 6), page(1, 9, 1, extension=None), page(1, 1, 3, database=32767)]
    got = V.buffer_pool_consumers(frame(spark, "buffer_pages", pages), frame(spark, "database_catalog", [{**AT, "database_id": 5, "name": "d5"}])).collect()
    assert {(r.database_name, r.is_in_bpool_extension): (r.pages, r.cached_mb, r.rows_per_page, r.free_bytes_per_page, r.modified_pages) for r in got} == {
        ("d5", False): (2, 2 / 128, 4.0, 400.0, 1), ("d5", None): (1, 1 / 128, 1.0, 100.0, 0), ("Resource database", False): (1, 1 / 128, 3.0, 300.0, 0),
    }


def test_inmemory_totals_equal_separate_sums(spark):
    consumers = [(5, 1, "PGPOOL", None, None, 100, None), (5, 2, "VARHEAP", -7, 0, 20, 10), (5, 3, "VARHEAP", 7, 0, 5, 4), (5, 4, "HASH", 7, 1, 3, None), (6, 1, "PGPOOL", None, None, 8, None), (5, 3, "VARHEAP", 7, 0, 5, 4)]
    objects = frame(spark, "database_objects", [{**AT, "database_id": 5, "object_id": 7, "schema_name": "dbo", "object_name": "Hot", "index_id": i} for i in (0, 1)])
    catalog = frame(spark, "database_catalog", [{**AT, "database_id": 5, "name": "d5"}])
    got = V.inmemory_usage(frame(spark, "server_inventory", [{**AT, "memory_consumers": consumers}]), catalog, objects).collect()
    assert {(r.level, r.database_id, r.object_name): (r.consumers, r.allocated_bytes, r.used_bytes) for r in got} == {
        ("object", 5, "Hot"): (2, 8, 4), ("database", 5, None): (4, 128, 14), ("database", 6, None): (1, 8, None), ("server", None, None): (5, 136, 14),
    }


def test_growth_from_overlapping_reads_within_the_window(spark):
    def event(read, hours_ago, pages=128, kind=92, file="data", session=None):
        start = T - timedelta(hours=hours_ago)
        return {**AT, "snapshot_ts": read, "event_class": kind, "database_id": 5, "file_name": file, "integer_data": pages, "duration_us": 2500, "start_time": start, "end_time": start, "session_id": session}

    early = T - timedelta(hours=12)
    trace = [event(early, 20), event(T, 20, session=51), event(T, 1, 8, 93, "gone"), event(early, 71.9), event(early, 72), event(T, 3, -64, 94), event(T, 3, None), event(T, 2, 5, 22)]
    file = (1, "data", "ROWS", "f", "ONLINE", 256, -1, 10, True, "C:", "NTFS", 1, 1)
    got = V.autogrow_events(frame(spark, "trace_events", trace), frame(spark, "database_catalog", [{**AT, "database_id": 5, "name": "d5", "files": [file]}])).collect()
    assert sorted((r.start_time, r.file_name, r.file_kind, r.growth_kb, r.duration_ms, r.size_mb, r.growth_kind, r.session_id) for r in got) == [
        (T - timedelta(hours=71.9), "data", "data", 1024, 2.5, 2.0, "percent", None), (T - timedelta(hours=20), "data", "data", 1024, 2.5, 2.0, "percent", 51),
        (T - timedelta(hours=1), "gone", "log", 64, 2.5, None, None, None),
    ]
