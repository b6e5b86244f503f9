"""Declared superset schemas of the telemetry tables.

Every table is read with its declared schema, so a column that an older host
version does not deliver reads as NULL instead of changing the schema, and
timestamps (stored without a zone, in UTC) read as Spark TIMESTAMP values.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "xe_events": ",\n".join([
        "server_id BIGINT",
        "object_name STRING",
        "file_name STRING",
        "file_offset BIGINT",
        "timestamp_utc TIMESTAMP",
        "event_data STRING",
    ]),
    "ddl_messages": ",\n".join([
        "server_id BIGINT",
        "queue_order BIGINT",
        "conversation_handle STRING",
        "message_sequence_number BIGINT",
        "message_type_name STRING",
        "service_name STRING",
        "received_at TIMESTAMP",
        "message_body STRING",
    ]),
    "server_samples": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "server_name STRING",
        "collector_session_id BIGINT",
        "start_time TIMESTAMP",
        "version_int BIGINT",
        "version_banner STRING",
        "edition_id BIGINT",
        "engine_edition BIGINT",
        "is_clustered BOOLEAN",
        "arch BIGINT",
        "os_type STRING",
        "os_version STRING",
        "virtual_machine_type BIGINT",
        "ms_ticks BIGINT",
        "cpu_count BIGINT",
        "hyperthread_ratio BIGINT",
        "socket_count BIGINT",
        "max_workers_count BIGINT",
        "total_physical_kb BIGINT",
        "available_physical_kb BIGINT",
        "committed_kb BIGINT",
        "committed_target_kb BIGINT",
        "memory_model BIGINT",
        "locked_page_allocations_kb BIGINT",
        "process_physical_memory_in_use_kb BIGINT",
        "process_virtual_address_space_committed_kb BIGINT",
        "process_physical_memory_low BOOLEAN",
        "process_virtual_memory_low BOOLEAN",
        "low_memory_threshold_mb BIGINT",
        "system_manufacturer STRING",
        "bios_vendor STRING",
        "processor_name STRING",
        "schedulers ARRAY<STRUCT<scheduler_id: BIGINT, cpu_id: BIGINT, parent_node_id: BIGINT, is_online: BOOLEAN, status: STRING, current_tasks_count: BIGINT, active_workers_count: BIGINT, current_workers_count: BIGINT, runnable_tasks_count: BIGINT, work_queue_count: BIGINT>>",
        "semaphores ARRAY<STRUCT<resource_semaphore_id: BIGINT, pool_id: BIGINT, target_memory_kb: BIGINT, max_target_memory_kb: BIGINT, total_memory_kb: BIGINT, available_memory_kb: BIGINT, granted_memory_kb: BIGINT, used_memory_kb: BIGINT, grantee_count: BIGINT, waiter_count: BIGINT, timeout_error_count: BIGINT, forced_grant_count: BIGINT>>",
        "memory_clerks ARRAY<STRUCT<type: STRING, memory_node_id: BIGINT, pages_kb: BIGINT, virtual_memory_committed_kb: BIGINT, shared_memory_committed_kb: BIGINT, awe_allocated_kb: BIGINT>>",
    ]),
    "config_samples": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "configuration_id BIGINT",
        "name STRING",
        "value BIGINT",
        "value_in_use BIGINT",
        "minimum BIGINT",
        "maximum BIGINT",
        "is_dynamic BOOLEAN",
        "is_advanced BOOLEAN",
    ]),
    "session_samples": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "session_id BIGINT",
        "login_time TIMESTAMP",
        "status STRING",
        "host_name STRING",
        "login_name STRING",
        "program_name STRING",
        "host_process_id BIGINT",
        "is_user_process BOOLEAN",
        "last_request_start_time TIMESTAMP",
        "last_request_end_time TIMESTAMP",
        "database_id BIGINT",
        "cpu_time BIGINT",
        "memory_usage BIGINT",
        "reads BIGINT",
        "logical_reads BIGINT",
        "writes BIGINT",
        "open_transaction_count BIGINT",
        "transaction_isolation_level BIGINT",
        "lock_timeout BIGINT",
        "deadlock_priority BIGINT",
        "text_size BIGINT",
        "language STRING",
        "date_format STRING",
        "date_first BIGINT",
        "quoted_identifier BOOLEAN",
        "arithabort BOOLEAN",
        "ansi_null_dflt_on BOOLEAN",
        "ansi_defaults BOOLEAN",
        "ansi_warnings BOOLEAN",
        "ansi_padding BOOLEAN",
        "ansi_nulls BOOLEAN",
        "concat_null_yields_null BOOLEAN",
        "group_id BIGINT",
        "endpoint_id BIGINT",
        "most_recent_sql_handle STRING",
        "input_buffer STRING",
        "session_space STRUCT<user_objects_alloc_page_count: BIGINT, user_objects_dealloc_page_count: BIGINT, internal_objects_alloc_page_count: BIGINT, internal_objects_dealloc_page_count: BIGINT>",
        "transactions ARRAY<STRUCT<transaction_id: BIGINT, name: STRING, transaction_begin_time: TIMESTAMP, transaction_type: BIGINT, transaction_state: BIGINT, is_user_transaction: BOOLEAN, database_id: BIGINT, database_transaction_begin_time: TIMESTAMP, log_record_count: BIGINT, log_bytes_used: BIGINT, is_snapshot: BOOLEAN>>",
    ]),
    "request_samples": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "session_id BIGINT",
        "request_id BIGINT",
        "start_time TIMESTAMP",
        "status STRING",
        "command STRING",
        "database_id BIGINT",
        "sql_handle STRING",
        "plan_handle STRING",
        "statement_start_offset BIGINT",
        "statement_end_offset BIGINT",
        "blocking_session_id BIGINT",
        "wait_type STRING",
        "wait_time BIGINT",
        "wait_resource STRING",
        "last_wait_type STRING",
        "cpu_time BIGINT",
        "total_elapsed_time BIGINT",
        "reads BIGINT",
        "logical_reads BIGINT",
        "writes BIGINT",
        "percent_complete DOUBLE",
        "estimated_completion_time BIGINT",
        "open_transaction_count BIGINT",
        "transaction_id BIGINT",
        "transaction_isolation_level BIGINT",
        "lock_timeout BIGINT",
        "deadlock_priority BIGINT",
        "granted_query_memory BIGINT",
        "dop BIGINT",
        "parallel_worker_count BIGINT",
        "memory_grant STRUCT<request_time: TIMESTAMP, grant_time: TIMESTAMP, requested_memory_kb: BIGINT, granted_memory_kb: BIGINT, required_memory_kb: BIGINT, used_memory_kb: BIGINT, max_used_memory_kb: BIGINT, ideal_memory_kb: BIGINT, queue_id: BIGINT, wait_order: BIGINT, is_next_candidate: BOOLEAN, wait_time_ms: BIGINT, dop: BIGINT, query_cost: DOUBLE, resource_semaphore_id: BIGINT, pool_id: BIGINT>",
        "task_space STRUCT<user_objects_alloc_page_count: BIGINT, user_objects_dealloc_page_count: BIGINT, internal_objects_alloc_page_count: BIGINT, internal_objects_dealloc_page_count: BIGINT>",
        "tasks ARRAY<STRUCT<exec_context_id: BIGINT, task_address: STRING, task_state: STRING, scheduler_id: BIGINT, pending_io_count: BIGINT, context_switches_count: BIGINT, worker_state: STRING, wait_resumed_ms_ticks: BIGINT, usermode_time_ms: BIGINT, kernel_time_ms: BIGINT>>",
    ]),
    "waiting_samples": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "waiting_task_address STRING",
        "session_id BIGINT",
        "exec_context_id BIGINT",
        "wait_duration_ms BIGINT",
        "wait_type STRING",
        "resource_address STRING",
        "blocking_task_address STRING",
        "blocking_session_id BIGINT",
        "blocking_exec_context_id BIGINT",
        "resource_description STRING",
    ]),
    "lock_samples": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "request_session_id BIGINT",
        "request_request_id BIGINT",
        "request_exec_context_id BIGINT",
        "resource_type STRING",
        "resource_subtype STRING",
        "resource_database_id BIGINT",
        "resource_description STRING",
        "resource_associated_entity_id BIGINT",
        "resource_lock_partition BIGINT",
        "request_mode STRING",
        "request_type STRING",
        "request_status STRING",
        "request_owner_type STRING",
    ]),
    "cache_stats": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "kind STRING",
        "sql_handle STRING",
        "plan_handle STRING",
        "statement_start_offset BIGINT",
        "statement_end_offset BIGINT",
        "database_id BIGINT",
        "object_id BIGINT",
        "plan_dbid STRING",
        "cached_time TIMESTAMP",
        "last_execution_time TIMESTAMP",
        "execution_count BIGINT",
        "total_worker_time BIGINT",
        "last_worker_time BIGINT",
        "min_worker_time BIGINT",
        "max_worker_time BIGINT",
        "total_logical_reads BIGINT",
        "last_logical_reads BIGINT",
        "min_logical_reads BIGINT",
        "max_logical_reads BIGINT",
        "total_physical_reads BIGINT",
        "last_physical_reads BIGINT",
        "min_physical_reads BIGINT",
        "max_physical_reads BIGINT",
        "total_logical_writes BIGINT",
        "last_logical_writes BIGINT",
        "min_logical_writes BIGINT",
        "max_logical_writes BIGINT",
        "total_elapsed_time BIGINT",
        "last_elapsed_time BIGINT",
    ]),
    "sql_texts": ",\n".join([
        "server_id BIGINT",
        "sql_handle STRING",
        "dbid BIGINT",
        "objectid BIGINT",
        "encrypted BOOLEAN",
        "text STRING",
    ]),
    "database_catalog": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "database_id BIGINT",
        "name STRING",
        "state BIGINT",
        "state_desc STRING",
        "recovery_model_desc STRING",
        "compatibility_level BIGINT",
        "is_read_only BOOLEAN",
        "source_database_id BIGINT",
        "user_access_desc STRING",
        "is_auto_close_on BOOLEAN",
        "is_auto_shrink_on BOOLEAN",
        "page_verify_option_desc STRING",
        "log_reuse_wait_desc STRING",
        "replica_role STRING",
        "secondary_allow_connections STRING",
        "log_size_kb BIGINT",
        "log_used_kb BIGINT",
        "version_store_kb BIGINT",
        "files ARRAY<STRUCT<file_id: BIGINT, name: STRING, type_desc: STRING, physical_name: STRING, state_desc: STRING, size_pages: BIGINT, max_size_pages: BIGINT, growth: BIGINT, is_percent_growth: BOOLEAN, volume_mount_point: STRING, file_system_type: STRING, volume_total_bytes: BIGINT, volume_available_bytes: BIGINT>>",
        "backups ARRAY<STRUCT<type: STRING, backup_start_date: TIMESTAMP, backup_finish_date: TIMESTAMP, backup_size: BIGINT, compressed_backup_size: BIGINT, is_copy_only: BOOLEAN>>",
    ]),
    "database_objects": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "database_id BIGINT",
        "object_id BIGINT",
        "index_id BIGINT",
        "hobt_id BIGINT",
        "object_name STRING",
        "schema_name STRING",
        "owner_name STRING",
        "type_desc STRING",
        "index_name STRING",
    ]),
    "server_inventory": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "workload_groups ARRAY<STRUCT<group_id: BIGINT, name: STRING, pool_id: BIGINT, pool_name: STRING, classifier_function: STRING, total_request_count: BIGINT, active_request_count: BIGINT, queued_request_count: BIGINT, total_cpu_usage_ms: BIGINT, blocked_task_count: BIGINT, importance: STRING, request_max_memory_grant_percent: BIGINT, group_max_requests: BIGINT, max_dop: BIGINT, pool_min_cpu_percent: BIGINT, pool_max_cpu_percent: BIGINT, pool_cap_cpu_percent: BIGINT, pool_min_memory_percent: BIGINT, pool_max_memory_percent: BIGINT, pool_used_memory_kb: BIGINT, pool_max_memory_kb: BIGINT, pool_scheduler_mask: BIGINT>>",
        "linked_servers ARRAY<STRUCT<linked_id: BIGINT, name: STRING, product: STRING, provider: STRING, data_source: STRING, catalog: STRING, connect_timeout: BIGINT, query_timeout: BIGINT, is_linked: BOOLEAN, is_rpc_out_enabled: BOOLEAN, is_data_access_enabled: BOOLEAN, modify_date: TIMESTAMP>>",
        "linked_logins ARRAY<STRUCT<linked_id: BIGINT, local_principal_id: BIGINT, local_principal_name: STRING, uses_self_credential: BOOLEAN, remote_name: STRING, modify_date: TIMESTAMP>>",
        "triggers ARRAY<STRUCT<database_id: BIGINT, trigger_id: BIGINT, name: STRING, parent_class_desc: STRING, parent_type_desc: STRING, schema_name: STRING, parent_name: STRING, type_desc: STRING, create_date: TIMESTAMP, modify_date: TIMESTAMP, is_ms_shipped: BOOLEAN, is_disabled: BOOLEAN, is_instead_of_trigger: BOOLEAN, is_not_for_replication: BOOLEAN>>",
        "features ARRAY<STRUCT<database_id: BIGINT, feature_name: STRING>>",
        "clock_hands ARRAY<STRUCT<cache_address: STRING, name: STRING, type: STRING, pages_kb: BIGINT, pages_in_use_kb: BIGINT, entries_count: BIGINT, entries_in_use_count: BIGINT, clock_hand: STRING, clock_status: STRING, rounds_count: BIGINT, removed_all_rounds_count: BIGINT, removed_last_round_count: BIGINT, updated_last_round_count: BIGINT, last_tick_time: BIGINT>>",
        "memory_consumers ARRAY<STRUCT<database_id: BIGINT, memory_consumer_id: BIGINT, memory_consumer_type_desc: STRING, object_id: BIGINT, index_id: BIGINT, allocated_bytes: BIGINT, used_bytes: BIGINT>>",
        "clusters ARRAY<STRUCT<cluster_name: STRING, quorum_type_desc: STRING, quorum_state_desc: STRING>>",
        "cluster_nodes ARRAY<STRUCT<node_name: STRING, status_description: STRING, is_current_owner: BOOLEAN>>",
        "cluster_members ARRAY<STRUCT<member_name: STRING, member_type_desc: STRING, member_state_desc: STRING, number_of_quorum_votes: BIGINT>>",
        "cluster_networks ARRAY<STRUCT<member_name: STRING, network_subnet_ip: STRING, network_prefix_length: BIGINT, is_public: BOOLEAN>>",
        "replicas ARRAY<STRUCT<database_id: BIGINT, replica_id: STRING, is_local: BOOLEAN, synchronization_state_desc: STRING, synchronization_health_desc: STRING, is_suspended: BOOLEAN, suspend_reason_desc: STRING, log_send_queue_size: BIGINT, log_send_rate: BIGINT, redo_queue_size: BIGINT, redo_rate: BIGINT, last_commit_time: TIMESTAMP, secondary_lag_seconds: BIGINT, is_failover_ready: BOOLEAN, is_database_joined: BOOLEAN>>",
    ]),
    "buffer_pages": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "database_id BIGINT",
        "file_id BIGINT",
        "page_id BIGINT",
        "page_type STRING",
        "row_count BIGINT",
        "free_space_in_bytes BIGINT",
        "is_modified BOOLEAN",
        "numa_node BIGINT",
        "read_microsec BIGINT",
        "is_in_bpool_extension BOOLEAN",
    ]),
    "trace_events": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "event_class BIGINT",
        "database_id BIGINT",
        "file_name STRING",
        "integer_data BIGINT",
        "duration_us BIGINT",
        "start_time TIMESTAMP",
        "end_time TIMESTAMP",
        "session_id BIGINT",
    ]),
    "ring_records": ",\n".join([
        "server_id BIGINT",
        "snapshot_ts TIMESTAMP",
        "ring_buffer_type STRING",
        "timestamp BIGINT",
        "record STRING",
    ]),
    "orders": ",\n".join([
        "o_orderkey BIGINT",
        "o_custkey BIGINT",
        "o_orderstatus STRING",
        "o_totalprice DOUBLE",
        "o_orderdate TIMESTAMP",
        "o_orderpriority STRING",
    ]),
    "lineitem": ",\n".join([
        "l_orderkey BIGINT",
        "l_partkey BIGINT",
        "l_suppkey BIGINT",
        "l_linenumber INT",
        "l_quantity DOUBLE",
        "l_extendedprice DOUBLE",
        "l_discount DOUBLE",
        "l_tax DOUBLE",
        "l_returnflag STRING",
        "l_linestatus STRING",
        "l_shipdate TIMESTAMP",
    ]),
    "region": ",\n".join([
        "r_regionkey INT",
        "r_name STRING",
    ]),
}

# The five activity snapshot tables loaded by the snapshot ingest job.
SNAPSHOT_TABLES = (
    "session_samples",
    "request_samples",
    "waiting_samples",
    "lock_samples",
    "server_samples",
)
