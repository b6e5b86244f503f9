"""What each server has: linked servers, triggers, cache sweeps, buffer pool and in-memory use, and file growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.common import K, database_names, server_snapshots
from fleetwatch.operators.health import database_scope

#: The engine's own database, which no catalog lists.
RESOURCE_DATABASE = 32767


def linked_servers(servers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Linked servers with options and login mappings, at each server's latest snapshot that lists them.

    One row per linked server and login mapping, with NULL login columns for a
    link without mappings. A server without links, or one whose links were never
    collected, has a single row with ``has_links`` false. A link that is listed
    twice counts once, as it was modified last.
    """
    known = servers.groupBy("server_id").agg(F.max_by("server_name", "snapshot_ts").alias("server_name"))
    listed = inventory.where("linked_servers is not null").groupBy("server_id").agg(
        F.max_by(F.struct("snapshot_ts", "linked_servers", "linked_logins"), "snapshot_ts").alias("i")
    )

    both = known.join(listed, "server_id", "full_outer").select("server_id", "server_name", "i.*")
    links = both.withColumn("links", F.array_distinct(F.filter("linked_servers", lambda s: s["is_linked"]))).withColumn(
        "links", F.filter("links", lambda x: ~F.exists("links", lambda y: (y["linked_id"] == x["linked_id"]) & (F.struct(y["modify_date"], y) > F.struct(x["modify_date"], x))))
    )
    s = links.select("server_id", "server_name", "snapshot_ts", "linked_logins", F.explode_outer("links").alias("s"))
    logins = F.array_distinct(F.filter("linked_logins", lambda x: x["linked_id"] == F.col("s")["linked_id"]))
    rows = s.select("server_id", "server_name", "snapshot_ts", "s", F.explode_outer(logins).alias("l"))
    return rows.select(
        "server_id", "server_name", "snapshot_ts", F.col("s").isNotNull().alias("has_links"), F.col("s.name").alias("linked_server"),
        "s.product", "s.provider", "s.data_source", "s.catalog", "s.connect_timeout", "s.query_timeout",
        "s.is_rpc_out_enabled", "s.is_data_access_enabled", F.col("s.modify_date").alias("link_modified"),
        F.when(F.col("l.local_principal_id") == 0, "every other login").otherwise(F.col("l.local_principal_name")).alias("local_login"),
        "l.uses_self_credential", "l.remote_name", F.col("l.modify_date").alias("login_modified"),
    )


def trigger_inventory(catalog: DataFrame, inventory: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Enabled server triggers, and table triggers of the databases in scope with behaviour and disabled flags.

    ``level`` is 'server' or 'table'. Triggers that the engine ships, triggers on
    views and those in system, offline or unreadable databases are left out.
    """
    t = inventory.where("triggers is not null").dropDuplicates(K).select(*K, F.explode(F.array_distinct("triggers")).alias("t"))
    t = t.where(~F.col("t.is_ms_shipped")).select(*K, F.col("t.database_id").alias("database_id"), "t")
    scope = database_scope(catalog, ids).where("is_inspectable").select(*K, "database_id", F.col("name").alias("database_name")).dropDuplicates([*K, "database_id"])
    server = t.where("t.parent_class_desc = 'SERVER' and not t.is_disabled").withColumn("database_name", F.lit(None).cast("string"))
    table = t.where("t.parent_class_desc = 'OBJECT_OR_COLUMN' and t.parent_type_desc = 'USER_TABLE'").join(scope, [*K, "database_id"])
    return server.withColumn("level", F.lit("server")).unionByName(table.withColumn("level", F.lit("table"))).select(
        *K, "level", "database_id", "database_name", "t.schema_name", F.col("t.parent_name").alias("table_name"),
        F.col("t.name").alias("trigger_name"), "t.type_desc",
        F.when(F.col("t.is_instead_of_trigger"), "INSTEAD OF").otherwise("AFTER").alias("behaviour"),
        "t.is_disabled", "t.is_not_for_replication", "t.create_date", "t.modify_date",
    )


def cache_clock_hands(servers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Caches whose clock hands swept at least once, numbered per server snapshot by entries removed, most first.

    Caches are told apart by address, as several may share a name. The time of
    the last sweep comes from the server's tick count at that snapshot and is
    NULL without a server sample.
    """
    h = inventory.where("clock_hands is not null").select(*K, F.explode("clock_hands").alias("h")).where("h.rounds_count > 0")
    h = h.select(*K, "h.*").dropDuplicates([*K, "cache_address", "clock_hand"])
    ticks = server_snapshots(servers).select(*K, "ms_ticks")
    last = F.timestamp_millis(F.unix_millis("snapshot_ts") + F.col("last_tick_time") - F.col("ms_ticks"))
    order = Window.partitionBy(*K).orderBy(F.desc("removed_all_rounds_count"), "type", "cache_address", "clock_hand")
    return h.join(ticks, K, "left").select(
        *K, "cache_address", "name", "type", "clock_hand", "clock_status", "rounds_count", "removed_all_rounds_count",
        "removed_last_round_count", "updated_last_round_count", "pages_kb", "pages_in_use_kb", "entries_count", "entries_in_use_count",
        last.alias("last_sweep"), F.row_number().over(order).cast("bigint").alias("pos"),
    )


def buffer_pool_consumers(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cached MB, rows and free bytes per page and mean read time per database, memory node and extension flag.

    A page that was seen twice counts once. If its values differ, it had changed
    in between, so the look that found it modified, else the one with more rows,
    counts. Pages are first settled by their own key, which spreads a server with
    a large pool over many tasks.
    """
    page = [*K, "database_id", "file_id", "page_id"]
    values = ["is_modified", "row_count", "free_space_in_bytes", "numa_node", "is_in_bpool_extension", "read_microsec"]
    settled = pages.groupBy(*page).agg(F.max(F.struct(*values)).alias("v")).select(*K, "database_id", "v.*")
    used = settled.groupBy(*K, "database_id", "numa_node", "is_in_bpool_extension").agg(
        F.count("*").alias("pages"), (F.count("*") / 128.0).cast("double").alias("cached_mb"),
        F.avg("row_count").alias("rows_per_page"), F.avg("free_space_in_bytes").alias("free_bytes_per_page"),
        F.sum(F.col("is_modified").cast("bigint")).alias("modified_pages"), F.avg("read_microsec").alias("avg_read_us"),
    )
    name = F.when(F.col("database_id") == RESOURCE_DATABASE, "Resource database").otherwise(F.col("database_name"))
    return used.join(database_names(catalog), ["server_id", "database_id"], "left").select(
        *K, "database_id", name.alias("database_name"), "numa_node", "is_in_bpool_extension",
        "pages", "cached_mb", "modified_pages", "rows_per_page", "free_bytes_per_page", "avg_read_us",
    )


def inmemory_usage(inventory: DataFrame, catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """Memory of memory-optimized tables at three levels: 'object', 'database' and 'server'.

    Only user objects have rows of their own; the totals also hold what system
    objects and the databases themselves allocated. ``used_bytes`` counts the
    consumers that report it and is NULL where none does.
    """
    c = inventory.where("memory_consumers is not null").select(*K, F.explode("memory_consumers").alias("c")).select(*K, "c.*")
    c = c.dropDuplicates([*K, "database_id", "memory_consumer_id"])
    levels = [[F.col(x) for x in level] for level in ([*K, "database_id", "object_id"], [*K, "database_id"], K)]
    sums = c.groupingSets(levels, *K, "database_id", "object_id").agg(
        F.grouping_id().alias("level"), F.count("*").alias("consumers"),
        F.sum("allocated_bytes").alias("allocated_bytes"), F.sum("used_bytes").alias("used_bytes"),
    ).where("level > 0 or object_id > 0")
    names = objects.groupBy("server_id", "database_id", "object_id").agg(F.max_by(F.struct("schema_name", "object_name"), "snapshot_ts").alias("o"))
    named = sums.join(database_names(catalog), ["server_id", "database_id"], "left").join(names, ["server_id", "database_id", "object_id"], "left")
    level = F.when(F.col("level") == 0, "object").when(F.col("level") == 1, "database").otherwise("server")
    return named.select(*K, level.alias("level"), "database_id", "database_name", "object_id", "o.schema_name", "o.object_name", "consumers", "allocated_bytes", "used_bytes")


def catalog_files(catalog: DataFrame) -> DataFrame:
    """Every file of each server's databases as last catalogued: (server_id, database_id, file_name, file)."""
    latest = catalog.groupBy("server_id", "database_id").agg(F.max_by("files", "snapshot_ts").alias("files"))
    files = latest.select("server_id", "database_id", F.explode("files").alias("file"))
    return files.groupBy("server_id", "database_id", F.col("file.name").alias("file_name")).agg(F.min_by("file", "file.file_id").alias("file"))


def autogrow_events(trace: DataFrame, catalog: DataFrame, hours: int = 72) -> DataFrame:
    """Growth of data and log files in the ``hours`` before each server's latest read of its trace.

    Reads overlap, so an event that several hold counts once. Files that the
    catalog no longer lists keep their events, with NULL size and growth kind.
    """
    reads = trace.groupBy("server_id").agg(F.max("snapshot_ts").alias("read_ts"))
    event = ["server_id", "event_class", "database_id", "file_name", "start_time", "end_time", "integer_data", "duration_us"]
    grown = trace.where("event_class in (92, 93) and integer_data > 0").groupBy(*event).agg(F.max("session_id").alias("session_id"))
    recent = grown.join(reads, "server_id").where(F.col("start_time") > F.col("read_ts") - F.make_dt_interval(hours=F.lit(hours)))
    rows = recent.join(database_names(catalog), ["server_id", "database_id"], "left")
    rows = rows.join(catalog_files(catalog), ["server_id", "database_id", "file_name"], "left")
    return rows.select(
        "server_id", "database_id", "database_name", "file_name", F.when(F.col("event_class") == 92, "data").otherwise("log").alias("file_kind"),
        (F.col("integer_data") * 8).alias("growth_kb"), (F.col("duration_us") / 1000.0).alias("duration_ms"), "start_time", "end_time", "session_id",
        (F.col("file.size_pages") / 128.0).alias("size_mb"), F.when(F.col("file.is_percent_growth"), "percent").when(~F.col("file.is_percent_growth"), "fixed").alias("growth_kind"),
    )
