"""Lookups shared by many jobs: names, texts, server samples, pages, settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.asof import asof_lookup

K = ["server_id", "snapshot_ts"]


# Columns whose equal values mark rows as exact copies of each other, per table.
COPY_KEYS = {
    "session_samples": ["server_id", "snapshot_ts", "session_id"],
    "request_samples": ["server_id", "snapshot_ts", "session_id", "request_id"],
    "server_samples": ["server_id", "snapshot_ts"],
    "config_samples": ["server_id", "snapshot_ts", "configuration_id"],
    "database_catalog": ["server_id", "snapshot_ts", "database_id"],
    "cache_stats": ["server_id", "snapshot_ts", "kind", "sql_handle", "statement_start_offset"],
    "sql_texts": ["server_id", "sql_handle"],
}


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop exact repeated rows of a collected table.

    Rows equal in the table's key columns are copies, so deduplicating on the
    keys gives the same rows as a whole-row distinct while hashing only the
    keys - and leaves the data partitioned by the keys the next join uses.
    """
    return df.dropDuplicates(COPY_KEYS[table])


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    return distinct_rows(sessions, "session_samples")


def distinct_requests(requests: DataFrame) -> DataFrame:
    return distinct_rows(requests, "request_samples")


def distinct_texts(sql_texts: DataFrame) -> DataFrame:
    """One text row per server and handle (a handle may be collected twice)."""
    return sql_texts.dropDuplicates(["server_id", "sql_handle"])


def database_names(catalog: DataFrame) -> DataFrame:
    """Database name per server and database id (from the latest catalog row)."""
    return catalog.groupBy("server_id", "database_id").agg(
        F.max_by("name", "snapshot_ts").alias("database_name")
    )


def server_snapshots(servers: DataFrame) -> DataFrame:
    """One server sample per server and snapshot (repeated samples are identical)."""
    return servers.dropDuplicates(K)


def page_type(page: Column) -> Column:
    """Kind of allocation page a page number falls on; '*' for ordinary pages.

    PFS pages repeat every 8088 pages, GAM, SGAM, DCM and BCM pages every
    511232 pages (at offsets 0/2, 1/3, 6 and 7). NULL stays NULL.
    """
    interval = 511232
    return (
        F.when(page.isNull(), F.lit(None).cast("string"))
        .when((page == 1) | (page % 8088 == 0), "PFS")
        .when((page == 2) | (page % interval == 0), "GAM")
        .when((page == 3) | ((page - 1) % interval == 0), "SGAM")
        .when((page - 6) % interval == 0, "DCM")
        .when((page - 7) % interval == 0, "BCM")
        .otherwise("*")
    )


def setting_wide(config: DataFrame, names: dict[str, str]) -> DataFrame:
    """Settings ``name -> column`` as one row per server and config snapshot.

    Uses ``value_in_use``. A snapshot that lacks a setting has NULL for it,
    also when it lacks them all. The pivot has an explicit value list, so
    Spark does not scan for the distinct names first.
    """
    wide = config.groupBy("server_id", "snapshot_ts").pivot("name", list(names)).agg(F.first("value_in_use"))
    return wide.select("server_id", F.col("snapshot_ts").alias("config_ts"), *[F.col(f"`{n}`").alias(c) for n, c in names.items()])


def with_settings(samples: DataFrame, config: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add settings in force at each sample: the server's latest config snapshot not after it.

    A setting missing from that snapshot is NULL, as is every setting when
    the server has no earlier config snapshot.
    """
    wide = setting_wide(config, names)
    return asof_lookup(samples, wide, ["server_id"], "snapshot_ts", "config_ts", list(names.values()))


def isolation_name(level: Column, compact: bool = False) -> Column:
    """Transaction isolation level name (0-5)."""
    labels = (
        ["Unspecified", "ReadUncommitted", "ReadCommitted", "RepeatableRead", "Serializable", "Snapshot"]
        if compact
        else ["Unspecified", "Read Uncommitted", "Read Committed", "Repeatable Read", "Serializable", "Snapshot"]
    )
    out = F.when(level.isNull(), F.lit(None).cast("string"))
    for i, name in enumerate(labels):
        out = out.when(level == i, name)
    return out


def sum_non_null(arr: Column, value) -> Column:
    """SQL ``sum`` over an array: NULLs ignored, NULL when no value is present."""
    vals = F.filter(F.transform(arr, value), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, v: acc + v))


def max_non_null(arr: Column, value) -> Column:
    """SQL ``max`` over an array: NULLs ignored, NULL when no value is present."""
    return F.array_max(F.filter(F.transform(arr, value), lambda v: v.isNotNull()))
