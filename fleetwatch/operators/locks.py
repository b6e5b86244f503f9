"""Lock analytics: lock counts, locked resources of waits, owning objects, lock trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.common import K, database_names, page_type

_LOCK_KEY = K + ["request_session_id", "request_request_id"]


def lock_summary(locks: DataFrame) -> DataFrame:
    """Lock counts per request, database, resource kind, object or storage unit, mode and status.

    Identical rows each count. PAGE locks get the kind of allocation page.
    """
    rt = F.col("resource_type")
    entity = F.col("resource_associated_entity_id")
    page = F.regexp_extract("resource_description", r"^\s*\d+:(\d+)", 1).try_cast("bigint")
    shaped = locks.select(
        *_LOCK_KEY, "resource_database_id", "resource_type",
        F.when(rt == "OBJECT", entity).alias("object_id"),
        F.when(rt.isin("PAGE", "KEY", "RID", "HOBT"), entity).alias("hobt_id"),
        F.when(rt == "PAGE", page_type(page)).alias("page_type"),
        "request_mode", "request_status",
    )
    keys = [c for c in shaped.columns]
    return shaped.groupBy(*keys).agg(F.count(F.lit(1)).alias("lock_count"))


def _word_value(text: Column, key: str) -> Column:
    """Text after ``key=`` up to the next space; NULL when the key is absent."""
    return F.when(text.rlike(rf"(?:^|\s){key}="), F.regexp_extract(text, rf"(?:^|\s){key}=(\S*)", 1))


def _int_value(text: Column, key: str) -> Column:
    return _word_value(text, key).try_cast("bigint")


def blocked_resources(waits: DataFrame, catalog: DataFrame) -> DataFrame:
    """For lock waits, the locked resource read from the wait's resource description."""
    w = waits.filter(F.col("wait_type").startswith("LCK_M_")).dropDuplicates()
    d = F.col("resource_description")
    lock_type = F.when(d.isNotNull(), F.regexp_extract(d, r"^\s*(\S+)", 1))
    hobt = F.when(
        lock_type.isin("pagelock", "ridlock"), F.coalesce(_int_value(d, "associatedObjectId"), _int_value(d, "hobtid"))
    ).otherwise(_int_value(d, "hobtid"))
    meta = F.when(d.contains("classid="), F.regexp_extract(d, r"classid=(.*?) dbid=", 1))
    shaped = w.select(
        *K, "waiting_task_address", "session_id", lock_type.alias("lock_type"),
        _int_value(d, "dbid").alias("database_id"),
        _int_value(d, "objid").alias("object_id"),
        hobt.alias("hobt_id"),
        _int_value(d, "fileid").alias("file_id"),
        _int_value(d, "pageid").alias("page_id"),
        _word_value(d, "hash").alias("app_hash"),
        F.when(d.rlike(r"classid=.*? dbid="), meta).alias("metadata_class"),
    )
    return shaped.join(database_names(catalog), ["server_id", "database_id"], "left").select(
        *K, "waiting_task_address", "session_id", "lock_type", "database_id", "database_name", "object_id",
        "hobt_id", "file_id", "page_id", "app_hash", "metadata_class",
    )


def lock_resources(locks: DataFrame) -> DataFrame:
    """Each lock with its parsed resource: file, page, slot, key hash, object and stats ids, app lock name."""
    d = F.col("resource_description")
    rt = F.col("resource_type")
    triple = r"^\s*(\d+):(\d+)(?::(\d+))?"
    return locks.select(
        "*",
        F.when(rt.isin("PAGE", "RID", "EXTENT"), F.regexp_extract(d, triple, 1).try_cast("bigint")).alias("file_id"),
        F.when(rt.isin("PAGE", "RID", "EXTENT"), F.regexp_extract(d, triple, 2).try_cast("bigint")).alias("page_id"),
        F.when(rt == "RID", F.regexp_extract(d, triple, 3).try_cast("bigint")).alias("slot_id"),
        F.when(rt == "KEY", F.regexp_extract(d, r"\(([0-9a-fA-F]+)\)", 1)).alias("key_hash"),
        F.when(rt == "METADATA", F.regexp_extract(d, r"object_id = (\d+)", 1).try_cast("bigint")).alias("metadata_object_id"),
        F.when(rt == "METADATA", F.regexp_extract(d, r"stats_id = (\d+)", 1).try_cast("bigint")).alias("stats_id"),
        F.when(rt == "APPLICATION", F.regexp_extract(d, r"^\d+:\[(.*)\]:", 1)).alias("app_lock_name"),
        F.when(rt == "OBJECT", F.col("resource_associated_entity_id")).alias("object_id"),
        F.when(rt.isin("PAGE", "KEY", "RID", "HOBT", "ALLOCATION_UNIT", "EXTENT"), F.col("resource_associated_entity_id")).alias("hobt_id"),
    )


NAMES = ["object_name", "schema_name", "owner_name"]


def with_objects(locks: DataFrame, objects: DataFrame | None) -> DataFrame:
    """Add index, object, schema and owner names by storage unit or object id; unknown ones stay NULL.

    A lock on a storage unit also gets the id of the object that owns the unit.
    """
    if objects is None:
        return locks.withColumns({"index_id": F.lit(None).cast("bigint"), **{c: F.lit(None).cast("string") for c in ["index_name", *NAMES]}})
    db = ["server_id", "database_id"]
    units = objects.where("hobt_id is not null").groupBy(*db, "hobt_id").agg(
        F.max_by(F.struct(F.col("object_id").alias("owner"), "index_id", "index_name"), "snapshot_ts").alias("unit")
    )
    names = objects.where("object_id is not null").groupBy(*db, "object_id").agg(F.max_by(F.struct(*NAMES), "snapshot_ts").alias("names"))
    found = locks.join(units, [*db, "hobt_id"], "left").withColumn("object_id", F.coalesce("object_id", "unit.owner"))
    return found.join(names, [*db, "object_id"], "left").select(
        *locks.columns, "unit.index_id", "unit.index_name", *[f"names.{c}" for c in NAMES]
    )


def acquired_locks(locks: DataFrame, catalog: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Every held or waited lock with its database, object, index, schema and owner names and parsed resource.

    Names come from ``objects``, the objects and indexes of each database; a
    lock on something it lacks keeps its ids.
    """
    resolved = lock_resources(locks).withColumnRenamed("resource_database_id", "database_id")
    resolved = resolved.withColumn("object_id", F.coalesce("object_id", "metadata_object_id"))
    out = with_objects(resolved, objects).join(database_names(catalog), ["server_id", "database_id"], "left")
    return out.select(
        *_LOCK_KEY, "request_exec_context_id", "database_id", "database_name", "resource_type", "resource_subtype",
        "resource_description", "object_id", *NAMES, "hobt_id", "index_id", "index_name",
        "file_id", "page_id", "slot_id", "key_hash", "stats_id", "app_lock_name",
        "request_mode", "request_type", "request_status", "request_owner_type",
    )


def resolve_lock_objects(locks: DataFrame, catalog: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Lock counts per request resolved to database, object, index, schema and owner names."""
    resolved = acquired_locks(locks, catalog, objects)
    keys = _LOCK_KEY + [
        "database_id", "database_name", "resource_type", "object_id", *NAMES, "hobt_id", "index_id", "index_name",
        "request_mode", "request_status",
    ]
    return resolved.groupBy(*keys).agg(F.count(F.lit(1)).alias("lock_count"))


def lock_tree(locks: DataFrame, catalog: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Per request, a nested tree: databases, each with its own locks and its objects.

    Database-level entries (DATABASE, METADATA, APPLICATION locks) sit on the
    database; object and storage-unit locks are grouped under their object, or
    under the storage unit if its object is unknown, with summed counts per
    index, mode and status. Arrays are sorted, so
    the tree is deterministic; ``lock_xml`` renders it as XML.
    """
    summary = resolve_lock_objects(locks, catalog, objects)
    is_object = F.col("object_id").isNotNull() | F.col("hobt_id").isNotNull()
    db_locks = summary.filter(~is_object).groupBy(*_LOCK_KEY, "database_id", "database_name").agg(
        F.array_sort(F.collect_list(F.struct("resource_type", "request_mode", "request_status", "lock_count"))).alias("locks")
    )
    owner = [*_LOCK_KEY, "database_id", "database_name", "object_id", *NAMES, "hobt_id"]
    modes = summary.filter(is_object).withColumn("hobt_id", F.when(F.col("object_id").isNull(), F.col("hobt_id")))
    modes = modes.groupBy(*owner, "resource_type", "index_name", "request_mode", "request_status").agg(F.sum("lock_count").alias("lock_count"))
    obj_modes = modes.groupBy(*owner).agg(
        F.sum("lock_count").alias("lock_count"),
        F.array_sort(F.collect_list(F.struct("resource_type", "index_name", "request_mode", "request_status", "lock_count"))).alias("locks"),
    )
    objs = obj_modes.groupBy(*_LOCK_KEY, "database_id", F.col("database_name").alias("_name")).agg(
        F.array_sort(F.collect_list(F.struct("object_id", "hobt_id", *NAMES, "lock_count", "locks"))).alias("objects")
    )
    # by id alone: the name is NULL for a database that the catalog lacks
    dbs = db_locks.join(objs, [*_LOCK_KEY, "database_id"], "full_outer").withColumn("database_name", F.coalesce("database_name", "_name"))
    tree = dbs.groupBy(*_LOCK_KEY).agg(
        F.array_sort(F.collect_list(F.struct(
            "database_id", "database_name",
            F.coalesce("locks", F.array().cast("array<struct<resource_type:string,request_mode:string,request_status:string,lock_count:bigint>>")).alias("locks"),
            "objects",
        ))).alias("databases")
    )
    return tree.withColumn("lock_xml", F.to_xml(F.struct("databases"), {"rowTag": "locks"}))
