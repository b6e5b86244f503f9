"""Names of locked objects, clusters, resource pools and features from the object and inventory tables. All rows are made up."""

from __future__ import annotations

from datetime import datetime

from fleetwatch.operators import health as H
from fleetwatch.operators import locks as L
from tests.rows import frame

AT = {"server_id": 1, "snapshot_ts": datetime(2026, 12, 7, 1)}


def test_locks_carry_object_index_schema_and_owner_names(spark):
    lock = {**AT, "request_session_id": 60, "request_request_id": 0, "resource_database_id": 7, "request_mode": "X", "request_status": "GRANT"}
    locks = frame(spark, "lock_samples", [
        {**lock, "resource_type": kind, "resource_associated_entity_id": entity}
        for kind, entity in [("OBJECT", 99), ("KEY", 500), ("KEY", 501), ("KEY", 999)]
    ])
    named = {**AT, "database_id": 7, "object_id": 99, "object_name": "Orders", "schema_name": "sales", "owner_name": "dbo"}
    objects = frame(spark, "database_objects", [
        {**named, "index_id": 1, "hobt_id": 500, "index_name": "PK"}, {**named, "index_id": 2, "hobt_id": 501, "index_name": "IX"},
        {**named, "database_id": 8, "hobt_id": 999, "index_name": "other database"},
    ])
    catalog = frame(spark, "database_catalog", [{**AT, "database_id": 7, "name": "Shop"}])
    names = ("Orders", "sales", "dbo")
    want = {(99, *names, None, None), (99, *names, 500, "PK"), (99, *names, 501, "IX"), (None, None, None, None, 999, None)}
    for operator in (L.acquired_locks, L.resolve_lock_objects):
        rows = operator(locks, catalog, objects).collect()
        assert len(rows) == 4
        assert {(r.object_id, r.object_name, r.schema_name, r.owner_name, r.hobt_id, r.index_name) for r in rows} == want
    (row,) = L.lock_tree(locks, catalog, objects).collect()
    assert {(o.object_name, o.hobt_id, o.lock_count) for o in row.databases[0].objects} == {("Orders", None, 3), (None, 999, 1)}


def test_ha_status_has_cluster_and_replicas(spark):
    servers = frame(spark, "server_samples", [{**AT, "server_name": "A", "is_clustered": True}])
    catalog = frame(spark, "database_catalog", [{**AT, "database_id": i, "name": f"d{i}", "state": 0} for i in (1, 5)])
    replica = [5, "r1", False, "SYNCHRONIZED", "HEALTHY", False, None, 12, 100, 251, 200, None, 3, True, True]
    inventory = frame(spark, "server_inventory", [
        {**AT, "clusters": [("C", "NODE_MAJORITY", "NORMAL_QUORUM")], "cluster_nodes": [("N1", "up", True)], "replicas": [tuple(replica)]},
        {**AT, "snapshot_ts": datetime(2026, 12, 7, 3)},
    ])
    rows = {r.database_id: r for r in H.ha_status(servers, catalog, inventory).collect()}
    assert set(rows) == {1, 5} and all(r.clusters[0].quorum_state_desc == "NORMAL_QUORUM" and r.cluster_nodes for r in rows.values())
    assert (rows[5].log_send_queue_size, rows[5].redo_queue_size, rows[5].secondary_lag_seconds, rows[5].failover_ready) == (12, 251, 3, True)
    assert rows[1].replica_id is None and not rows[1].failover_ready


def test_resource_pools_have_classifier_affinity_and_groups(spark):
    group = (3, "load", 4, "etl", "dbo.classify", 10, 1, 0, 99, 0, "High", 25, 0, 2, 0, 50, 60, 0, 70, 5, 9, 5)
    inventory = frame(spark, "server_inventory", [{**AT, "workload_groups": [group, (8, "more", *group[2:])]}])
    (row,) = H.resource_pools(frame(spark, "server_samples", []), inventory).collect()
    assert (row.pool_name, row.classifier_function, row.affinity_schedulers) == ("etl", "dbo.classify", [0, 2])
    assert [(g.name, g.max_dop, g.total_request_count) for g in row.workload_groups] == [("load", 2, 10), ("more", 2, 10)]


def test_feature_usage_has_persisted_features_once(spark):
    catalog = frame(spark, "database_catalog", [{**AT, "database_id": 5, "name": "d5", "replica_role": "PRIMARY"}])
    inventory = frame(spark, "server_inventory", [{**AT, "features": [(5, "Compression"), (5, "Compression")]}])
    found = H.feature_usage(catalog, inventory).collect()
    assert sorted((r.database_name, r.feature) for r in found) == [("d5", "Availability replica"), ("d5", "Compression")]
