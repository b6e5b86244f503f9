"""Fleet inventory and health checks, one job over all servers and snapshots.

Settings are taken as of each server sample: the server's latest config
snapshot not after it (see :func:`fleetwatch.operators.common.with_settings`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.common import K, database_names, server_snapshots, with_settings


def _cpu_schedulers(arr: Column) -> Column:
    """Schedulers that run user work: id below 255 on a node below 64."""
    return F.filter(F.coalesce(arr, F.array()), lambda s: (s["scheduler_id"] < 255) & (s["parent_node_id"] < 64))


def processor_counts(servers: DataFrame) -> DataFrame:
    """CPUs, online CPUs and NUMA nodes per server sample."""
    s = server_snapshots(servers)
    sch = _cpu_schedulers(F.col("schedulers"))
    return s.select(
        "*",
        F.size(sch).cast("bigint").alias("cpus"),
        F.size(F.filter(sch, lambda x: x["is_online"] == F.lit(True))).cast("bigint").alias("online_cpus"),
        F.size(F.array_distinct(F.transform(sch, lambda x: x["parent_node_id"]))).cast("bigint").alias("numa_nodes"),
    )


def server_uptime(servers: DataFrame) -> DataFrame:
    """Minutes since start (minute boundaries crossed), split into days, hours and minutes."""
    s = server_snapshots(servers)
    minutes = F.floor(
        (F.unix_seconds(F.date_trunc("minute", "snapshot_ts")) - F.unix_seconds(F.date_trunc("minute", "start_time"))) / 60
    ).cast("bigint")
    return s.select(*K, "start_time", minutes.alias("uptime_minutes")).select(
        *K, "start_time", "uptime_minutes",
        F.expr("uptime_minutes div 1440").alias("days"),
        F.expr("(uptime_minutes % 1440) div 60").alias("hours"),
        F.expr("uptime_minutes % 60").alias("minutes"),
    )


def server_profile(servers: DataFrame) -> DataFrame:
    """Version, platform and hardware profile per server sample."""
    s = server_snapshots(servers)
    v = F.col("version_int")
    return s.select(
        *K, "server_name",
        F.shiftright(v, 24).alias("major"),
        F.shiftright(v, 16).bitwiseAND(255).alias("minor"),
        v.bitwiseAND(65535).alias("build"),
        "edition_id", "engine_edition", "os_type", "os_version", "arch",
        (F.col("virtual_machine_type") > 0).alias("is_virtual"),
        "is_clustered", "cpu_count", "socket_count",
        F.expr("total_physical_kb div 1024").alias("memory_mb"),
    )


def check_firmware(servers: DataFrame) -> DataFrame:
    """Flag physical machines with a known faulty firmware vendor and processor pair."""
    s = server_snapshots(servers)
    physical = ~((F.col("virtual_machine_type") > 0) | (F.lower("os_type") != "windows"))
    faulty = (F.lower("bios_vendor") == "hp") & F.lower("processor_name").rlike("xeon.*e5")
    verdict = (
        F.when(~F.coalesce(physical, F.lit(False)), "NOT_PHYSICAL")
        .when(F.coalesce(faulty, F.lit(False)), "WARNING")
        .otherwise("NOT_AFFECTED")
    )
    return s.select(*K, "bios_vendor", "processor_name", verdict.alias("verdict"))


def check_locked_pages(servers: DataFrame) -> DataFrame:
    """Whether each sample uses locked pages, from the memory model or locked allocations."""
    s = server_snapshots(servers)
    locked = F.coalesce(F.col("memory_model").isin(2, 3), F.lit(False)) | F.coalesce(
        F.col("locked_page_allocations_kb") > 0, F.lit(False)
    )
    return s.select(*K, "memory_model", "locked_page_allocations_kb", locked.alias("locked_pages"))


def check_maxdop(servers: DataFrame, config: DataFrame) -> DataFrame:
    """Recommended degree of parallelism and a verdict on the current setting."""
    p = processor_counts(servers)
    p = with_settings(p, config, {"max degree of parallelism": "current_maxdop"})
    cpus, a, nodes = F.col("cpus"), F.col("online_cpus"), F.col("numa_nodes")
    major = F.shiftright("version_int", 24)
    c = F.when(nodes > 0, F.ceil(cpus / nodes))
    half = F.when(nodes > 0, F.ceil(cpus / nodes / 2))
    uncapped = (
        F.when(nodes == 1, F.least(a, F.lit(8)))
        .when((nodes > 1) & (major >= 13), F.when(c <= 15, c).otherwise(half))
        .when(nodes > 1, F.least(c, F.lit(8)))
    )
    recommended = F.when((nodes > 1) & (major >= 13) & (c > 15), F.least(half, F.lit(16))).otherwise(uncapped)
    cur = F.col("current_maxdop")
    verdict = (
        F.when(cur.isNull(), F.lit(None).cast("string"))
        .when(cur > a, "WARNING")
        .when((nodes == 1) & (a <= 8), F.when(cur.isin(0) | (cur == a), "OK").otherwise("WARNING"))
        .when((cur == 0) | (cur > uncapped), "WARNING")
        .otherwise("OK")
    )
    return p.select(
        *K, "cpus", F.col("online_cpus").alias("affined_cpus"), "numa_nodes",
        recommended.cast("bigint").alias("recommended_maxdop"), cur.alias("current_maxdop"), verdict.alias("verdict"),
    )


def check_numa_affinity(servers: DataFrame) -> DataFrame:
    """On multi-node servers, warn when a node has exactly one online CPU, else when one has none."""
    s = server_snapshots(servers).select(*K, F.explode(_cpu_schedulers(F.col("schedulers"))).alias("x"))
    per_node = s.groupBy(*K, F.col("x.parent_node_id").alias("node")).agg(
        F.count_if(F.col("x.is_online") == F.lit(True)).alias("online")
    )
    per = per_node.groupBy(*K).agg(
        F.count(F.lit(1)).alias("numa_nodes"),
        F.count_if(F.col("online") == 1).alias("nodes_one_cpu"),
        F.count_if(F.col("online") == 0).alias("nodes_no_cpu"),
    ).filter(F.col("numa_nodes") >= 2)
    verdict = F.when(F.col("nodes_one_cpu") > 0, "WARNING_ONE_CPU").when(F.col("nodes_no_cpu") > 0, "WARNING_NO_CPU").otherwise("OK")
    return per.select(*K, "numa_nodes", "nodes_one_cpu", "nodes_no_cpu", verdict.alias("verdict"))


# Memory reserved for the operating system (MB) by physical memory (MB, at most).
OS_RESERVE_MB = [(2048, 512), (4096, 819), (8192, 1228), (12288, 2048), (24576, 2560), (32768, 3072)]
OS_RESERVE_ABOVE_MB = 4096
# Thread stack size per worker (MB) by architecture bits.
STACK_MB = {32: 0.5, 64: 2.0, 128: 4.0}
# Edition ids with a memory cap (MB) on servers above 32 GB.
EDITION_CAP_MB = {284895786: 65536, 1293598313: 65536, -1534726760: 131072}
UNCAPPED_ENGINE_EDITIONS = (3, 8)


def _recommended_memory(ram: Column) -> Column:
    reserve = reduce(lambda acc, kv: acc.when(ram <= kv[0], kv[1]), OS_RESERVE_MB, F.when(F.lit(False), 0)).otherwise(OS_RESERVE_ABOVE_MB)
    stack = reduce(lambda acc, kv: acc.when(F.col("arch") == kv[0], kv[1]), STACK_MB.items(), F.when(F.lit(False), 0.0))
    base = ram - reserve - F.col("max_workers_count") * stack - F.when(F.col("arch") == 32, 256).otherwise(0)
    capped = reduce(
        lambda acc, kv: acc.when(F.col("edition_id") == kv[0], F.least(base, F.lit(float(kv[1])))),
        EDITION_CAP_MB.items(),
        F.when(ram <= 32768, base),
    )
    return capped.when(F.col("engine_edition").isin(*UNCAPPED_ENGINE_EDITIONS), base).cast("double")


def recommend_max_memory(servers: DataFrame, config: DataFrame) -> DataFrame:
    """Recommended memory ceiling in MB and a verdict on the current setting."""
    s = server_snapshots(servers).withColumn("ram_mb", F.expr("total_physical_kb div 1024"))
    s = with_settings(s, config, {"max server memory (MB)": "current_mb"})
    rec = _recommended_memory(F.col("ram_mb"))
    s = s.withColumn("recommended_mb", rec)
    verdict = F.when(F.col("current_mb").isNull() | F.col("recommended_mb").isNull(), F.lit(None).cast("string")).when(
        F.col("current_mb") > F.col("recommended_mb"), "WARNING"
    ).otherwise("OK")
    return s.select(*K, "ram_mb", "recommended_mb", "current_mb", verdict.alias("verdict"))


DEFAULT_MAX_MEMORY = 2147483647


def check_memory_settings(servers: DataFrame, config: DataFrame) -> DataFrame:
    """Four verdicts per sample: maximum, minimum, free and committed memory.

    Maximum warns when left at the default, above physical memory, above the
    edition cap, or beyond one node's memory on NUMA servers; minimum warns
    when 0 on a virtual machine, equals the maximum, or exceeds a node's
    memory (0 on a cluster is informational); free memory warns at 5% or
    192 MB or less; committed memory reports growing or shrinking targets.
    """
    p = processor_counts(servers).withColumn("ram_mb", F.expr("total_physical_kb div 1024"))
    p = with_settings(p, config, {"max server memory (MB)": "max_mb", "min server memory (MB)": "min_mb"})
    node_mb = F.when(F.col("numa_nodes") > 1, F.col("ram_mb") / F.col("numa_nodes"))
    cap = reduce(lambda acc, kv: acc.when(F.col("edition_id") == kv[0], kv[1]), EDITION_CAP_MB.items(), F.when(F.lit(False), 0))
    mx, mn = F.col("max_mb"), F.col("min_mb")
    max_v = (
        F.when(mx.isNull(), F.lit(None).cast("string"))
        .when(mx == DEFAULT_MAX_MEMORY, "WARNING_DEFAULT")
        .when(mx > F.col("ram_mb"), "WARNING_ABOVE_RAM")
        .when(cap.isNotNull() & (mx > cap), "WARNING_ABOVE_EDITION_CAP")
        .when(node_mb.isNotNull() & (mx > node_mb), "WARNING_ABOVE_NODE")
        .otherwise("OK")
    )
    min_v = (
        F.when(mn.isNull(), F.lit(None).cast("string"))
        .when((mn == 0) & (F.col("virtual_machine_type") > 0), "WARNING_ZERO_ON_VM")
        .when((mn == 0) & F.col("is_clustered"), "INFO_ZERO_ON_CLUSTER")
        .when(mn == mx, "WARNING_EQUALS_MAX")
        .when(node_mb.isNotNull() & (mn > node_mb), "WARNING_ABOVE_NODE")
        .otherwise("OK")
    )
    avail = F.col("available_physical_kb")
    pct = F.floor(avail * 100 / F.col("total_physical_kb"))
    free_v = F.when(avail.isNull(), F.lit(None).cast("string")).when(
        (pct <= 5) | (F.expr("available_physical_kb div 1024") <= 192), "WARNING_LOW_FREE"
    ).otherwise("OK")
    commit_v = (
        F.when(F.col("committed_target_kb") > F.col("committed_kb"), "GROWING")
        .when(F.col("committed_target_kb") < F.col("committed_kb"), "SHRINKING")
        .otherwise("STABLE")
    )
    return p.select(
        *K, "ram_mb", "max_mb", "min_mb",
        max_v.alias("max_memory_verdict"), min_v.alias("min_memory_verdict"),
        free_v.alias("free_memory_verdict"), commit_v.alias("committed_memory_verdict"),
    )


def memory_summary(servers: DataFrame) -> DataFrame:
    """Process and system memory in MB with low-memory flags."""
    s = server_snapshots(servers)

    def mb(c: str) -> Column:
        return F.expr(f"{c} div 1024")

    return s.select(
        *K,
        mb("process_physical_memory_in_use_kb").alias("process_physical_mb"),
        mb("locked_page_allocations_kb").alias("locked_pages_mb"),
        mb("process_virtual_address_space_committed_kb").alias("process_virtual_committed_mb"),
        mb("total_physical_kb").alias("total_physical_mb"),
        mb("available_physical_kb").alias("available_physical_mb"),
        mb("committed_kb").alias("committed_mb"),
        mb("committed_target_kb").alias("target_mb"),
        "process_physical_memory_low", "process_virtual_memory_low",
    )


def processor_summary(servers: DataFrame, config: DataFrame) -> DataFrame:
    """CPU, online CPU, NUMA node and socket counts with affinity settings in force."""
    p = processor_counts(servers)
    p = with_settings(p, config, {"affinity mask": "affinity_mask", "affinity64 mask": "affinity64_mask"})
    return p.select(*K, "cpus", "online_cpus", "numa_nodes", F.col("socket_count").alias("sockets"), "affinity_mask", "affinity64_mask")


# Allocator types reported by name; all others are summed into 'Others'.
NAMED_CLERKS = (
    "CACHESTORE_COLUMNSTOREOBJECTPOOL", "CACHESTORE_CLRPROC", "CACHESTORE_OBJCP", "CACHESTORE_PHDR",
    "CACHESTORE_SQLCP", "CACHESTORE_TEMPTABLES", "MEMORYCLERK_SQLBUFFERPOOL", "MEMORYCLERK_SQLCLR",
    "MEMORYCLERK_SQLGENERAL", "MEMORYCLERK_SQLLOGPOOL", "MEMORYCLERK_SQLOPTIMIZER", "MEMORYCLERK_SQLQUERYCOMPILE",
    "MEMORYCLERK_SQLQUERYEXEC", "MEMORYCLERK_SQLQUERYPLAN", "MEMORYCLERK_SQLSTORENG", "MEMORYCLERK_XTP",
    "OBJECTSTORE_LOCK_MANAGER", "OBJECTSTORE_SNI_PACKET", "USERSTORE_DBMETADATA", "USERSTORE_OBJPERM",
)


def memory_clerks(servers: DataFrame) -> DataFrame:
    """KB per allocator type: twenty named types plus 'Others' (which leaves out AWE memory)."""
    s = server_snapshots(servers).select(*K, F.explode("memory_clerks").alias("c"))
    named = F.col("c.type").isin(*NAMED_CLERKS)
    base = F.col("c.pages_kb") + F.col("c.virtual_memory_committed_kb") + F.col("c.shared_memory_committed_kb")
    return s.select(
        *K,
        F.when(named, F.col("c.type")).otherwise("Others").alias("alloc_type"),
        F.when(named, base + F.col("c.awe_allocated_kb")).otherwise(base).alias("_kb"),
    ).groupBy(*K, "alloc_type").agg(F.sum("_kb").alias("alloc_kb"))


def configuration_listing(config: DataFrame) -> DataFrame:
    """All settings with range, configured and running value, and a pending-change flag."""
    return config.select(
        *K, "configuration_id", "name", "minimum", "maximum", "value", "value_in_use", "is_dynamic", "is_advanced",
        (F.col("value") != F.col("value_in_use")).alias("pending"),
    )


def configuration_wide(config: DataFrame, names: list[str]) -> DataFrame:
    """Running values of ``names`` as one row per server and config snapshot."""
    return config.groupBy(*K).pivot("name", names).agg(F.first("value_in_use"))


def database_scope(catalog: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Databases with their replica role and whether they can be inspected."""
    c = catalog
    if ids is not None:
        c = c.filter(F.col("database_id").isin(*ids) | F.col("database_id").between(1, 4))
    unreadable = (F.col("replica_role") == "SECONDARY") & (
        F.col("secondary_allow_connections").isNull() | (F.col("secondary_allow_connections") == "NO")
    )
    ok = (F.col("state") == 0) & (F.col("database_id") >= 5) & ~F.coalesce(unreadable, F.lit(False))
    return c.select(*K, "database_id", "name", "replica_role", F.coalesce(ok, F.lit(False)).alias("is_inspectable"))


def _pages_mb(files: Column, kind: str) -> Column:
    pages = F.aggregate(
        F.filter(F.coalesce(files, F.array()), lambda f: f["type_desc"] == kind),
        F.lit(0).cast("bigint"),
        lambda acc, f: acc + F.coalesce(f["size_pages"], F.lit(0)),
    )
    return F.floor(pages * 8 / 1024).cast("bigint")


def database_sizes(catalog: DataFrame) -> DataFrame:
    """Data, filestream, log and version store MB, percent of log used, and option flags."""
    c = catalog.filter(F.col("log_size_kb") > 0)
    return c.select(
        *K, "database_id", "name",
        _pages_mb(F.col("files"), "ROWS").alias("data_mb"),
        _pages_mb(F.col("files"), "LOG").alias("log_mb"),
        _pages_mb(F.col("files"), "FILESTREAM").alias("filestream_mb"),
        F.expr("version_store_kb div 1024").alias("version_store_mb"),
        (F.round(F.col("log_used_kb") / F.col("log_size_kb"), 2) * 100).alias("log_used_pct"),
        "recovery_model_desc", "is_auto_close_on", "is_auto_shrink_on", "page_verify_option_desc",
    )


def database_files(catalog: DataFrame) -> DataFrame:
    """Per file: size and maximum size in MB, growth in MB or percent."""
    f = catalog.select(*K, "database_id", F.explode("files").alias("f"))
    pct = F.col("f.is_percent_growth")
    return f.select(
        *K, "database_id", F.col("f.file_id").alias("file_id"), F.col("f.name").alias("file_name"),
        F.col("f.type_desc").alias("type_desc"), F.col("f.physical_name").alias("physical_name"),
        F.col("f.state_desc").alias("state_desc"),
        F.expr("f.size_pages * 8 div 1024").alias("size_mb"),
        F.when(F.col("f.max_size_pages") == -1, F.lit(-1).cast("bigint")).otherwise(F.expr("f.max_size_pages * 8 div 1024")).alias("max_size_mb"),
        F.when(pct == F.lit(False), F.expr("f.growth * 8 div 1024")).alias("growth_mb"),
        F.when(pct == F.lit(True), F.col("f.growth")).alias("growth_pct"),
    )


def disk_space(catalog: DataFrame) -> DataFrame:
    """Distinct volumes holding database files, with total and free MB, least free first."""
    f = catalog.select(*K, F.explode("files").alias("f")).filter(F.col("f.volume_mount_point").isNotNull())
    v = f.groupBy(*K, F.col("f.volume_mount_point").alias("volume_mount_point")).agg(
        F.expr("max(f.volume_total_bytes) div 1048576").alias("total_mb"),
        F.expr("max(f.volume_available_bytes) div 1048576").alias("free_mb"),
    )
    order = Window.partitionBy(*K).orderBy(F.col("free_mb").asc_nulls_first(), "volume_mount_point")
    return v.withColumn("pos", F.row_number().over(order).cast("bigint"))


BACKUP_LABELS = {"D": "Database", "I": "Differential", "L": "Log", "F": "File", "P": "Partial"}


def backups_since_full(catalog: DataFrame) -> DataFrame:
    """Backups from each database's latest full backup onward, copy-only excluded."""
    b = catalog.select(*K, "database_id", F.col("name").alias("database_name"), F.explode("backups").alias("b")).filter(
        F.col("b.is_copy_only") == F.lit(False)
    )
    full = F.when(F.col("b.type").isin("D", "F", "P"), F.col("b.backup_start_date"))
    b = b.withColumn("_full", F.max(full).over(Window.partitionBy(*K, "database_id")))
    b = b.filter(F.col("_full").isNotNull() & (F.col("b.backup_start_date") >= F.col("_full")))
    label = reduce(lambda acc, kv: acc.when(F.col("b.type") == kv[0], kv[1]), BACKUP_LABELS.items(), F.when(F.lit(False), ""))
    return b.select(
        "server_id", "database_id", "database_name", F.col("b.type").alias("type"), label.alias("type_label"),
        F.col("b.backup_start_date").alias("backup_start_date"), F.col("b.backup_finish_date").alias("backup_finish_date"),
        (F.col("b.backup_size") / 1048576.0).alias("size_mb"),
        (F.col("b.compressed_backup_size") / 1048576.0).alias("compressed_mb"),
    )


def ha_status(servers: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cluster state and replica synchronization, one row per inventory snapshot, database and replica.

    Every row carries its server's clusters (with quorum), nodes, members and
    networks at that snapshot. Databases outside a replica group have NULL
    replica columns. Without a replica's own word, a database is failover-ready
    when it is online, in a replica group and its log is not held back by it.
    """
    s = server_snapshots(servers).select("server_id", F.col("snapshot_ts").alias("_ts"), "server_name", "is_clustered")
    latest = s.groupBy("server_id").agg(F.max_by(F.struct("server_name", "is_clustered"), "_ts").alias("s"))
    parts = ["clusters", "cluster_nodes", "cluster_members", "cluster_networks"]
    taken = inventory.where(" or ".join(f"{c} is not null" for c in [*parts, "replicas"])).dropDuplicates(K)
    databases = catalog.groupBy("server_id", "database_id").agg(F.max_by(F.struct(
        "snapshot_ts", "name", "replica_role", "secondary_allow_connections", "state", "state_desc", "log_reuse_wait_desc", "log_size_kb", "log_used_kb",
    ), "snapshot_ts").alias("d"))
    at = taken.select("server_id", F.col("snapshot_ts").alias("_at"))
    databases = databases.join(at, "server_id", "left").select(
        "server_id", F.coalesce("_at", "d.snapshot_ts").alias("snapshot_ts"), "database_id", "d"
    )
    replicas = taken.select(*K, F.explode("replicas").alias("r")).select(*K, F.col("r.database_id").alias("database_id"), "r")
    rows = databases.join(replicas, [*K, "database_id"], "full_outer").join(taken.select(*K, *parts), K, "full_outer")
    ready = (F.col("d.state") == 0) & F.col("d.replica_role").isNotNull() & (F.col("d.log_reuse_wait_desc") != "AVAILABILITY_REPLICA")
    return rows.join(latest, "server_id", "left").select(
        *K, "s.server_name", "s.is_clustered", *parts, "database_id", "d.name", "d.replica_role", "d.secondary_allow_connections",
        "d.state_desc", "d.log_reuse_wait_desc", "d.log_size_kb", "d.log_used_kb",
        *[f"r.{c}" for c in (
            "replica_id", "is_local", "synchronization_state_desc", "synchronization_health_desc", "is_suspended", "suspend_reason_desc",
            "log_send_queue_size", "log_send_rate", "redo_queue_size", "redo_rate", "last_commit_time", "secondary_lag_seconds", "is_database_joined",
        )],
        F.coalesce("r.is_failover_ready", ready, F.lit(False)).alias("failover_ready"),
    )


def resource_pools(servers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per server snapshot and resource pool: classifier, limits, CPU affinity, grants and its workload groups.

    ``affinity_schedulers`` lists the schedulers of the pool's mask and is NULL
    without affinity. ``workload_groups`` holds usage and limits of each group.
    """
    s = processor_counts(servers)
    grants = s.select(*K, "online_cpus", F.explode("semaphores").alias("m")).groupBy(*K, F.col("m.pool_id").alias("pool_id")).agg(
        F.first("online_cpus").alias("online_cpus"),
        (F.sum("m.target_memory_kb") / 1024.0).alias("target_mb"),
        (F.sum("m.granted_memory_kb") / 1024.0).alias("granted_mb"),
        (F.sum("m.used_memory_kb") / 1024.0).alias("used_mb"),
        F.sum("m.grantee_count").alias("grantee_count"),
        F.sum("m.waiter_count").alias("waiter_count"),
        F.sum("m.timeout_error_count").alias("timeout_error_count"),
    )
    settings = [
        "pool_name", "classifier_function", "pool_min_cpu_percent", "pool_max_cpu_percent", "pool_cap_cpu_percent", "pool_min_memory_percent",
        "pool_max_memory_percent", "pool_used_memory_kb", "pool_max_memory_kb", "pool_scheduler_mask",
    ]
    group = F.struct(*[f"g.{c}" for c in (
        "group_id", "name", "importance", "total_request_count", "active_request_count", "queued_request_count", "blocked_task_count",
        "total_cpu_usage_ms", "request_max_memory_grant_percent", "group_max_requests", "max_dop",
    )])
    pools = inventory.dropDuplicates(K).select(*K, F.explode("workload_groups").alias("g")).groupBy(*K, F.col("g.pool_id").alias("pool_id")).agg(
        *[F.first(f"g.{c}").alias(c) for c in settings], F.array_sort(F.collect_set(group)).alias("workload_groups")
    )
    schedulers = F.expr("filter(sequence(0, 63), i -> shiftright(pool_scheduler_mask, i) & 1 = 1)")
    return grants.join(pools, [*K, "pool_id"], "full_outer").withColumn(
        "affinity_schedulers", F.when(F.col("pool_scheduler_mask").isNotNull(), schedulers)
    )


def feature_usage(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Database and feature pairs: persisted feature lists, and snapshots, FILESTREAM, replicas and full-text from the catalog."""
    c = catalog.select(
        *K, "database_id", F.col("name").alias("database_name"),
        F.array_compact(F.array(
            F.when(F.col("source_database_id").isNotNull(), F.lit("Database snapshot")),
            F.when(F.exists(F.coalesce("files", F.array()), lambda f: f["type_desc"] == "FILESTREAM"), F.lit("FILESTREAM")),
            F.when(F.col("replica_role").isNotNull(), F.lit("Availability replica")),
            F.when(F.exists(F.coalesce("files", F.array()), lambda f: f["type_desc"] == "FULLTEXT"), F.lit("Full-text catalog")),
        )).alias("features"),
    )
    probed = c.select(*K, "database_id", "database_name", F.explode("features").alias("feature"))
    listed = inventory.select(*K, F.explode("features").alias("f")).select(*K, "f.database_id", F.col("f.feature_name").alias("feature"))
    listed = listed.join(database_names(catalog), ["server_id", "database_id"], "left").select(probed.columns)
    return probed.unionByName(listed).distinct()


def health_findings(
    maxdop: DataFrame,
    numa: DataFrame,
    max_memory: DataFrame,
    memory_settings: DataFrame,
    locked_pages: DataFrame,
    firmware: DataFrame,
    slices: DataFrame,
) -> DataFrame:
    """All check verdicts as one findings table: (server, snapshot, category, check, severity, code, message)."""

    def finding(df: DataFrame, category: str, check: str, code: Column, message: Column) -> DataFrame:
        sev = F.when(code.startswith("WARNING"), "warning").when(code.startswith("INFO"), "info").otherwise("ok")
        return df.select(
            *K, F.lit(category).alias("category"), F.lit(check).alias("check"), sev.alias("severity"),
            code.alias("code"), message.alias("message"),
        ).filter(F.col("code").isNotNull())

    parts = [
        finding(maxdop, "processor", "max degree of parallelism", F.col("verdict"),
                F.format_string("current %s, recommended %s", F.col("current_maxdop").cast("string"), F.col("recommended_maxdop").cast("string"))),
        finding(numa, "processor", "numa node affinity", F.col("verdict"),
                F.format_string("%d nodes with one CPU, %d without CPU", F.col("nodes_one_cpu"), F.col("nodes_no_cpu"))),
        finding(max_memory, "memory", "max server memory", F.col("verdict"),
                F.format_string("current %s MB, recommended %s MB", F.col("current_mb").cast("string"), F.col("recommended_mb").cast("string"))),
        finding(memory_settings, "memory", "maximum memory", F.col("max_memory_verdict"), F.col("max_mb").cast("string")),
        finding(memory_settings, "memory", "minimum memory", F.col("min_memory_verdict"), F.col("min_mb").cast("string")),
        finding(memory_settings, "memory", "free memory", F.col("free_memory_verdict"), F.lit(None).cast("string")),
        finding(memory_settings, "memory", "committed memory", F.col("committed_memory_verdict"), F.lit(None).cast("string")),
        finding(locked_pages, "memory", "locked pages", F.when(F.col("locked_pages"), "OK").otherwise("INFO_NOT_LOCKED"), F.lit(None).cast("string")),
        finding(firmware, "platform", "firmware", F.col("verdict"), F.col("processor_name")),
        finding(
            slices.groupBy(*K).agg(F.max("alert_level").alias("alert_level")),
            "cpu", "cpu utilization",
            F.when(F.col("alert_level") == 90, "WARNING_CPU_90").when(F.col("alert_level") == 70, "WARNING_CPU_70").otherwise("OK"),
            F.col("alert_level").cast("string"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def memory_node_distribution(servers: DataFrame) -> DataFrame:
    """Memory in MB per memory node of each server sample, from the allocator clerks.

    Shows how memory spreads over NUMA nodes; node 64 holds the allocations
    of the dedicated admin connection.
    """
    c = server_snapshots(servers).select(*K, F.explode("memory_clerks").alias("c"))
    kb = (
        F.coalesce(F.col("c.pages_kb"), F.lit(0)) + F.coalesce(F.col("c.virtual_memory_committed_kb"), F.lit(0))
        + F.coalesce(F.col("c.shared_memory_committed_kb"), F.lit(0)) + F.coalesce(F.col("c.awe_allocated_kb"), F.lit(0))
    )
    per = c.groupBy(*K, F.col("c.memory_node_id").alias("memory_node_id")).agg(F.sum(kb).alias("_kb"))
    share = F.col("_kb") * 100.0 / F.sum("_kb").over(Window.partitionBy(*K))
    return per.select(*K, "memory_node_id", F.expr("_kb div 1024").alias("memory_mb"), F.round(share, 2).alias("share_pct"))


def processor_affinity(servers: DataFrame, config: DataFrame) -> DataFrame:
    """The CPU affinity in force as a bit string per NUMA node.

    One character per CPU, highest CPU first; nodes are separated by '_',
    highest node first. CPUs 0-31 read the 'affinity mask' setting and CPUs
    32-63 the 'affinity64 mask' setting; when both are 0 (or unset) every CPU
    is in use and shows '1'.
    """
    p = processor_counts(servers)
    p = with_settings(p, config, {"affinity mask": "affinity_mask", "affinity64 mask": "affinity64_mask"})
    sch = _cpu_schedulers(F.col("schedulers"))
    low, high = F.coalesce(F.col("affinity_mask"), F.lit(0)), F.coalesce(F.col("affinity64_mask"), F.lit(0))
    every = (low == 0) & (high == 0)

    def bit(cpu: Column) -> Column:
        mask = F.when(cpu < 32, low).otherwise(high)
        shift = F.when(cpu < 32, cpu).otherwise(cpu - 32)
        chosen = F.floor(mask / F.pow(F.lit(2), shift)).cast("bigint").bitwiseAND(1)
        return F.when(every, F.lit("1")).otherwise(chosen.cast("string"))

    nodes = F.array_sort(F.array_distinct(F.transform(sch, lambda x: x["parent_node_id"])), lambda a, b: F.when(a > b, -1).when(a < b, 1).otherwise(0))

    def node_bits(node: Column) -> Column:
        cpus = F.transform(F.filter(sch, lambda x: x["parent_node_id"] == node), lambda x: x["cpu_id"])
        ordered = F.array_sort(cpus, lambda a, b: F.when(a > b, -1).when(a < b, 1).otherwise(0))
        return F.array_join(F.transform(ordered, bit), "")

    return p.select(*K, "affinity_mask", "affinity64_mask", F.array_join(F.transform(nodes, node_bits), "_").alias("affinity_bits"))
