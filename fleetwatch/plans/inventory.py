"""Inventory jobs over a telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import inventory as V
from fleetwatch.sources.tables import Tables


def linked_servers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.linked_servers(t.server_samples, t.server_inventory)


def trigger_inventory(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    t = Tables(spark, base)
    return V.trigger_inventory(t.database_catalog, t.server_inventory, ids)


def cache_clock_hands(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.cache_clock_hands(t.server_samples, t.server_inventory)


def buffer_pool_consumers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.buffer_pool_consumers(t.buffer_pages, t.database_catalog)


def inmemory_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.inmemory_usage(t.server_inventory, t.database_catalog, t.database_objects)


def autogrow_events(spark: SparkSession, base: str, hours: int = 72) -> DataFrame:
    t = Tables(spark, base)
    return V.autogrow_events(t.trace_events, t.database_catalog, hours)
