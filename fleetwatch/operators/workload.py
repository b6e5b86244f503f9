"""Cached-plan workload statistics and plain relational lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions import text as T
from fleetwatch.operators.common import database_names, distinct_texts

MEASURES = ["worker_time", "logical_reads", "physical_reads", "logical_writes", "elapsed_time"]
MODULE_KINDS = ("procedure", "trigger", "function")
RESOURCE_DB = 32767


def _per_exec(total: str) -> Column:
    """Integer average per execution; NULL when never executed."""
    return F.when(F.col("execution_count") != 0, F.expr(f"{total} div execution_count"))


def module_stats(cache_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per cached procedure, trigger and function: per-execution averages and last/min/max."""
    m = cache_stats.filter(F.col("kind").isin(*MODULE_KINDS))
    j = m.join(database_names(catalog), ["server_id", "database_id"], "left")
    resource = F.col("database_id") == RESOURCE_DB
    cols = []
    for x in ("worker_time", "logical_reads", "physical_reads", "logical_writes"):
        cols += [_per_exec(f"total_{x}").alias(f"avg_{x}"), f"last_{x}", f"min_{x}", f"max_{x}"]
    return j.select(
        "server_id", "snapshot_ts", "kind", "database_id",
        F.when(resource, "Resource").otherwise(F.col("database_name")).alias("database_name"),
        F.when(resource, F.lit(None).cast("bigint")).otherwise(F.col("object_id")).alias("object_id"),
        "cached_time", "last_execution_time", "execution_count", *cols,
        _per_exec("total_elapsed_time").alias("avg_elapsed_time"), "last_elapsed_time",
    )


def query_stats(cache_stats: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Per cached statement: per-execution averages, the plan's database and the statement text."""
    q = cache_stats.filter(F.col("kind") == "statement")
    texts = distinct_texts(sql_texts).select("server_id", "sql_handle", "text")
    j = q.join(texts, ["server_id", "sql_handle"], "left")
    end = F.col("statement_end_offset")
    stmt = T.utf16_slice(F.col("text"), F.col("statement_start_offset"), F.when(end != -1, end))
    return j.select(
        "server_id", "snapshot_ts", "sql_handle", "statement_start_offset", "statement_end_offset",
        F.col("plan_dbid").try_cast("bigint").alias("database_id"), "execution_count",
        *[_per_exec(f"total_{x}").alias(f"avg_{x}") for x in MEASURES],
        stmt.alias("statement"),
    )


def top_statements_by_cpu(cache_stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cached statements with most total CPU per server at its latest statistics sample."""
    q = cache_stats.filter(F.col("kind") == "statement")
    latest = q.groupBy("server_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    at_latest = q.join(latest, ["server_id", "snapshot_ts"], "left_semi")
    order = Window.partitionBy("server_id").orderBy(
        F.col("total_worker_time").desc_nulls_last(), F.col("sql_handle").asc_nulls_first(),
        F.col("statement_start_offset").asc_nulls_first(), F.col("statement_end_offset").asc_nulls_first(),
    )
    ranked = at_latest.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= k)
    return ranked.select(
        "server_id", "rank", "snapshot_ts", "sql_handle", "statement_start_offset", "statement_end_offset",
        "total_worker_time", "execution_count",
    )


def skewed_lookup(requests: DataFrame, value: str | None) -> DataFrame:
    """Requests whose wait type equals ``value`` exactly; pushed down to the scan as an equality filter."""
    if value is None:
        return requests.limit(0).select("server_id", "snapshot_ts", "session_id", "request_id", "wait_type", "wait_time")
    return requests.filter(F.col("wait_type") == F.lit(value)).select(
        "server_id", "snapshot_ts", "session_id", "request_id", "wait_type", "wait_time"
    )


def invoice_line_profit(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer and line value for each order line, joined on the order key."""
    o = orders.select("o_orderkey", "o_custkey")
    j = lines.join(o, lines["l_orderkey"] == o["o_orderkey"], "inner")
    return j.select(
        "o_orderkey", "o_custkey", "l_linenumber",
        (F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))).alias("line_profit"),
    )


def apply_row_changes(store: DataFrame, changes: list[tuple]) -> DataFrame:
    """Apply an ordered batch of changes to a table, giving its new version.

    Each change is ``("update", predicate, {column: value})``,
    ``("delete", predicate)`` or ``("insert", rows)``; a predicate is a Column,
    and a NULL predicate result never matches. Rows are never collected: the
    result is one lineage of projections, filters and unions.
    """
    out = store
    for change in changes:
        op = change[0]
        if op == "update":
            _, pred, values = change
            hit = F.coalesce(pred, F.lit(False))
            out = out.select(*[
                F.when(hit, F.lit(values[c]).cast(out.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                for c in out.columns
            ])
        elif op == "delete":
            out = out.filter(~F.coalesce(change[1], F.lit(False)))
        elif op == "insert":
            rows = change[1]
            out = out.unionByName(rows.select(*[F.col(c).cast(out.schema[c].dataType) for c in out.columns]))
        else:
            raise ValueError(f"unknown change: {op}")
    return out
