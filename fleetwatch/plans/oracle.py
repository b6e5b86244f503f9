"""Reference SQL (DuckDB dialect) stating the results of jobs plain SQL can express.

Each constant is named for what it computes and reads the telemetry tables
registered as views under their own names. The tests compare every job with
its constant; jobs over XML documents, streams and graph walks are checked
by hand-built cases instead.
"""

from __future__ import annotations

SERVER_UPTIME_SQL = """
WITH s AS (SELECT DISTINCT * FROM server_samples),
u AS (SELECT server_id, snapshot_ts, start_time,
             CAST((epoch(date_trunc('minute', snapshot_ts)) - epoch(date_trunc('minute', start_time))) // 60 AS BIGINT) AS m
      FROM s)
SELECT server_id, snapshot_ts, start_time, m AS uptime_minutes, m // 1440 AS days, (m % 1440) // 60 AS hours, m % 60 AS minutes FROM u
"""

SERVER_PROFILE_SQL = """
SELECT DISTINCT server_id, snapshot_ts, server_name, version_int >> 24 AS major, (version_int >> 16) & 255 AS minor,
       version_int & 65535 AS build, edition_id, engine_edition, os_type, os_version, arch,
       virtual_machine_type > 0 AS is_virtual, is_clustered, cpu_count, socket_count, total_physical_kb // 1024 AS memory_mb
FROM (SELECT DISTINCT * FROM server_samples)
"""

CHECK_FIRMWARE_SQL = """
SELECT server_id, snapshot_ts, bios_vendor, processor_name,
       CASE WHEN coalesce(virtual_machine_type > 0 OR lower(os_type) <> 'windows', true) THEN 'NOT_PHYSICAL'
            WHEN coalesce(lower(bios_vendor) = 'hp' AND regexp_matches(lower(processor_name), 'xeon.*e5'), false) THEN 'WARNING'
            ELSE 'NOT_AFFECTED' END AS verdict
FROM (SELECT DISTINCT * FROM server_samples)
"""

CHECK_LOCKED_PAGES_SQL = """
SELECT server_id, snapshot_ts, memory_model, locked_page_allocations_kb,
       coalesce(memory_model IN (2, 3), false) OR coalesce(locked_page_allocations_kb > 0, false) AS locked_pages
FROM (SELECT DISTINCT * FROM server_samples)
"""

MEMORY_SUMMARY_SQL = """
SELECT server_id, snapshot_ts, process_physical_memory_in_use_kb // 1024 AS process_physical_mb,
       locked_page_allocations_kb // 1024 AS locked_pages_mb,
       process_virtual_address_space_committed_kb // 1024 AS process_virtual_committed_mb,
       total_physical_kb // 1024 AS total_physical_mb, available_physical_kb // 1024 AS available_physical_mb,
       committed_kb // 1024 AS committed_mb, committed_target_kb // 1024 AS target_mb,
       process_physical_memory_low, process_virtual_memory_low
FROM (SELECT DISTINCT * FROM server_samples)
"""

CONFIGURATION_LISTING_SQL = """
SELECT server_id, snapshot_ts, configuration_id, name, minimum, maximum, value, value_in_use, is_dynamic, is_advanced,
       value <> value_in_use AS pending
FROM config_samples
"""

DATABASE_FILES_SQL = """
WITH f AS (SELECT server_id, snapshot_ts, database_id, unnest(files) AS f FROM database_catalog)
SELECT server_id, snapshot_ts, database_id, f.file_id, f.name AS file_name, f.type_desc, f.physical_name, f.state_desc,
       f.size_pages * 8 // 1024 AS size_mb,
       CASE WHEN f.max_size_pages = -1 THEN -1 ELSE f.max_size_pages * 8 // 1024 END AS max_size_mb,
       CASE WHEN NOT f.is_percent_growth THEN f.growth * 8 // 1024 END AS growth_mb,
       CASE WHEN f.is_percent_growth THEN f.growth END AS growth_pct
FROM f
"""

DATABASE_SIZES_SQL = """
SELECT server_id, snapshot_ts, database_id, name,
       coalesce(list_sum(list_transform(list_filter(files, lambda x: x.type_desc = 'ROWS'), lambda x: coalesce(x.size_pages, 0))), 0) * 8 // 1024 AS data_mb,
       coalesce(list_sum(list_transform(list_filter(files, lambda x: x.type_desc = 'LOG'), lambda x: coalesce(x.size_pages, 0))), 0) * 8 // 1024 AS log_mb,
       coalesce(list_sum(list_transform(list_filter(files, lambda x: x.type_desc = 'FILESTREAM'), lambda x: coalesce(x.size_pages, 0))), 0) * 8 // 1024 AS filestream_mb,
       version_store_kb // 1024 AS version_store_mb,
       round(log_used_kb / log_size_kb, 2) * 100 AS log_used_pct,
       recovery_model_desc, is_auto_close_on, is_auto_shrink_on, page_verify_option_desc
FROM database_catalog WHERE log_size_kb > 0
"""

DISK_SPACE_SQL = """
WITH f AS (SELECT server_id, snapshot_ts, unnest(files) AS f FROM database_catalog),
v AS (SELECT server_id, snapshot_ts, f.volume_mount_point AS volume_mount_point,
             max(f.volume_total_bytes) // 1048576 AS total_mb, max(f.volume_available_bytes) // 1048576 AS free_mb
      FROM f WHERE f.volume_mount_point IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY free_mb NULLS FIRST, volume_mount_point) AS pos FROM v
"""

BACKUPS_SINCE_FULL_SQL = """
WITH b AS (SELECT server_id, snapshot_ts, database_id, name AS database_name, unnest(backups) AS b FROM database_catalog),
c AS (SELECT * FROM b WHERE b.is_copy_only = false),
m AS (SELECT *, max(CASE WHEN b.type IN ('D', 'F', 'P') THEN b.backup_start_date END)
             OVER (PARTITION BY server_id, snapshot_ts, database_id) AS full_start FROM c)
SELECT server_id, database_id, database_name, b.type AS type,
       CASE b.type WHEN 'D' THEN 'Database' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Log' WHEN 'F' THEN 'File' WHEN 'P' THEN 'Partial' END AS type_label,
       b.backup_start_date, b.backup_finish_date, b.backup_size / 1048576.0 AS size_mb, b.compressed_backup_size / 1048576.0 AS compressed_mb
FROM m WHERE full_start IS NOT NULL AND b.backup_start_date >= full_start
"""

THREAD_USAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM server_samples),
o AS (SELECT server_id, snapshot_ts, max_workers_count, list_filter(schedulers, lambda x: x.status = 'VISIBLE ONLINE') AS v FROM s)
SELECT server_id, snapshot_ts, max_workers_count AS total_threads,
       coalesce(list_sum(list_transform(v, lambda x: coalesce(x.current_workers_count, 0))), 0) AS used_threads,
       max_workers_count - coalesce(list_sum(list_transform(v, lambda x: coalesce(x.current_workers_count, 0))), 0) AS available_threads,
       coalesce(list_sum(list_transform(v, lambda x: coalesce(x.runnable_tasks_count, 0))), 0) AS tasks_waiting_cpu,
       coalesce(list_sum(list_transform(v, lambda x: coalesce(x.work_queue_count, 0))), 0) AS requests_waiting_threads
FROM o
"""

THREADPOOL_WAITS_SQL = """
WITH w AS (SELECT DISTINCT * FROM waiting_samples WHERE wait_type = 'THREADPOOL')
SELECT server_id, snapshot_ts,
       row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY wait_duration_ms DESC NULLS LAST, waiting_task_address NULLS FIRST) AS pos,
       waiting_task_address, session_id, wait_duration_ms, resource_description
FROM w
"""

RESOURCE_SEMAPHORES_SQL = """
WITH m AS (SELECT server_id, snapshot_ts, unnest(semaphores) AS m FROM (SELECT DISTINCT * FROM server_samples))
SELECT server_id, snapshot_ts, m.target_memory_kb / 1024.0 AS target_mb, m.max_target_memory_kb / 1024.0 AS max_target_mb,
       m.total_memory_kb / 1024.0 AS total_mb, m.available_memory_kb / 1024.0 AS available_mb,
       m.granted_memory_kb / 1024.0 AS granted_mb, m.used_memory_kb / 1024.0 AS used_mb,
       m.grantee_count, m.waiter_count, m.timeout_error_count, m.forced_grant_count
FROM m WHERE m.resource_semaphore_id = 0 AND m.pool_id = 2
"""

MEMORY_CLERKS_SQL = """
WITH c AS (SELECT server_id, snapshot_ts, unnest(memory_clerks) AS c FROM (SELECT DISTINCT * FROM server_samples)),
t AS (SELECT server_id, snapshot_ts,
             CASE WHEN c.type IN ('CACHESTORE_COLUMNSTOREOBJECTPOOL', 'CACHESTORE_CLRPROC', 'CACHESTORE_OBJCP', 'CACHESTORE_PHDR',
                  'CACHESTORE_SQLCP', 'CACHESTORE_TEMPTABLES', 'MEMORYCLERK_SQLBUFFERPOOL', 'MEMORYCLERK_SQLCLR',
                  'MEMORYCLERK_SQLGENERAL', 'MEMORYCLERK_SQLLOGPOOL', 'MEMORYCLERK_SQLOPTIMIZER', 'MEMORYCLERK_SQLQUERYCOMPILE',
                  'MEMORYCLERK_SQLQUERYEXEC', 'MEMORYCLERK_SQLQUERYPLAN', 'MEMORYCLERK_SQLSTORENG', 'MEMORYCLERK_XTP',
                  'OBJECTSTORE_LOCK_MANAGER', 'OBJECTSTORE_SNI_PACKET', 'USERSTORE_DBMETADATA', 'USERSTORE_OBJPERM')
                  THEN c.type ELSE 'Others' END AS alloc_type, c FROM c)
SELECT server_id, snapshot_ts, alloc_type,
       CAST(sum(c.pages_kb + c.virtual_memory_committed_kb + c.shared_memory_committed_kb
                + CASE WHEN alloc_type = 'Others' THEN 0 ELSE c.awe_allocated_kb END) AS BIGINT) AS alloc_kb
FROM t GROUP BY ALL
"""

LOCK_SUMMARY_SQL = """
SELECT server_id, snapshot_ts, request_session_id, request_request_id, resource_database_id, resource_type,
       CASE WHEN resource_type = 'OBJECT' THEN resource_associated_entity_id END AS object_id,
       CASE WHEN resource_type IN ('PAGE', 'KEY', 'RID', 'HOBT') THEN resource_associated_entity_id END AS hobt_id,
       CASE WHEN resource_type = 'PAGE' THEN (
           WITH p AS (SELECT TRY_CAST(regexp_extract(resource_description, '^\\s*\\d+:(\\d+)', 1) AS BIGINT) AS p)
           SELECT CASE WHEN p IS NULL THEN NULL WHEN p = 1 OR p % 8088 = 0 THEN 'PFS' WHEN p = 2 OR p % 511232 = 0 THEN 'GAM'
                       WHEN p = 3 OR (p - 1) % 511232 = 0 THEN 'SGAM' WHEN (p - 6) % 511232 = 0 THEN 'DCM'
                       WHEN (p - 7) % 511232 = 0 THEN 'BCM' ELSE '*' END FROM p) END AS page_type,
       request_mode, request_status, count(*) AS lock_count
FROM lock_samples GROUP BY ALL
"""

TEMPDB_USAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples), r AS (SELECT DISTINCT * FROM request_samples),
j AS (SELECT s.server_id, s.snapshot_ts, s.session_id, r.request_id,
             CASE WHEN r.request_id IS NOT NULL THEN r.task_space ELSE s.session_space END AS sp
      FROM s LEFT JOIN r ON s.server_id = r.server_id AND s.snapshot_ts = r.snapshot_ts AND s.session_id = r.session_id)
SELECT server_id, snapshot_ts, session_id, request_id,
       sp.user_objects_alloc_page_count + sp.internal_objects_alloc_page_count AS allocated_pages,
       CASE WHEN sp.user_objects_alloc_page_count + sp.internal_objects_alloc_page_count IS NOT NULL THEN
           greatest(sp.user_objects_alloc_page_count + sp.internal_objects_alloc_page_count
                    - sp.user_objects_dealloc_page_count - sp.internal_objects_dealloc_page_count, 0) END AS current_pages
FROM j
"""

SESSION_OPTIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples),
r AS (SELECT server_id, snapshot_ts, session_id, arg_min({'i': transaction_isolation_level, 'l': lock_timeout, 'd': deadlock_priority}, request_id) AS o
      FROM (SELECT DISTINCT * FROM request_samples) GROUP BY ALL),
j AS (SELECT s.*, r.o FROM s LEFT JOIN r USING (server_id, snapshot_ts, session_id))
SELECT server_id, snapshot_ts, session_id, text_size, language, date_format, date_first,
       CASE quoted_identifier WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS quoted_identifier,
       CASE arithabort WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS arithabort,
       CASE ansi_null_dflt_on WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS ansi_null_dflt_on,
       CASE ansi_defaults WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS ansi_defaults,
       CASE ansi_warnings WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS ansi_warnings,
       CASE ansi_padding WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS ansi_padding,
       CASE ansi_nulls WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS ansi_nulls,
       CASE concat_null_yields_null WHEN true THEN 'ON' WHEN false THEN 'OFF' END AS concat_null_yields_null,
       CASE CASE WHEN o IS NULL THEN transaction_isolation_level ELSE o.i END
            WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'ReadUncommitted' WHEN 2 THEN 'ReadCommitted'
            WHEN 3 THEN 'RepeatableRead' WHEN 4 THEN 'Serializable' WHEN 5 THEN 'Snapshot' END AS isolation_level,
       CASE WHEN o IS NULL THEN lock_timeout ELSE o.l END AS lock_timeout,
       CASE WHEN o IS NULL THEN deadlock_priority ELSE o.d END AS deadlock_priority
FROM j
"""

INVOICE_LINE_PROFIT_SQL = """
SELECT o.o_orderkey, o.o_custkey, l.l_linenumber, l.l_extendedprice * (1 - l.l_discount) AS line_profit
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
"""

SKEWED_LOOKUP_SQL = """
SELECT server_id, snapshot_ts, session_id, request_id, wait_type, wait_time FROM request_samples WHERE wait_type = 'CXPACKET'
"""

TOP_STATEMENTS_BY_CPU_SQL = """
WITH q AS (SELECT * FROM cache_stats WHERE kind = 'statement'),
l AS (SELECT server_id, max(snapshot_ts) AS snapshot_ts FROM q GROUP BY server_id),
r AS (SELECT q.*, row_number() OVER (PARTITION BY q.server_id ORDER BY total_worker_time DESC NULLS LAST, sql_handle NULLS FIRST,
                                      statement_start_offset NULLS FIRST, statement_end_offset NULLS FIRST) AS rank
      FROM q JOIN l USING (server_id, snapshot_ts))
SELECT server_id, rank, snapshot_ts, sql_handle, statement_start_offset, statement_end_offset, total_worker_time, execution_count
FROM r WHERE rank <= 10
"""

CPU_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_samples WHERE session_id >= 50),
s AS (SELECT server_id, snapshot_ts, session_id, bool_or(coalesce(len(list_filter(transactions, lambda t: t.is_snapshot = false)) > 0, false)) AS rcsi
      FROM session_samples GROUP BY ALL)
SELECT r.server_id, r.snapshot_ts,
       row_number() OVER (PARTITION BY r.server_id, r.snapshot_ts ORDER BY coalesce(parallel_worker_count, -1) DESC, cpu_time DESC NULLS LAST, r.session_id, request_id) AS pos,
       r.session_id, request_id, cpu_time, parallel_worker_count,
       CASE WHEN transaction_isolation_level = 2 AND coalesce(s.rcsi, false) THEN 'Read Committed Snapshot'
            ELSE CASE transaction_isolation_level WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'Read Uncommitted' WHEN 2 THEN 'Read Committed'
                 WHEN 3 THEN 'Repeatable Read' WHEN 4 THEN 'Serializable' WHEN 5 THEN 'Snapshot' END END AS isolation
FROM r LEFT JOIN s USING (server_id, snapshot_ts, session_id)
"""

LONGEST_WAIT_PER_TASK_SQL = """
WITH w AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts, waiting_task_address
                ORDER BY wait_duration_ms DESC, blocking_session_id NULLS FIRST, blocking_task_address NULLS FIRST) AS rn
           FROM waiting_samples)
SELECT server_id, snapshot_ts, waiting_task_address, session_id, wait_type, wait_duration_ms, blocking_session_id,
       coalesce(CASE WHEN regexp_matches(resource_description, '(^|\\s)pageid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)pageid=(\\S*)', 2) AS BIGINT) END,
                CASE WHEN regexp_matches(resource_description, '^\\d+:\\d+:\\d+$') THEN TRY_CAST(split_part(resource_description, ':', 3) AS BIGINT) END) AS page_id,
       CASE WHEN regexp_matches(resource_description, '(^|\\s)objid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)objid=(\\S*)', 2) AS BIGINT) END AS object_id
FROM w WHERE rn = 1
"""

BLOCKING_REPORT_SQL = """
WITH e AS (SELECT DISTINCT server_id, snapshot_ts, session_id, blocking_session_id AS b FROM request_samples
           WHERE blocking_session_id > 0 AND blocking_session_id <> session_id),
o AS (SELECT server_id, snapshot_ts, session_id, min(b) AS blocking_session_id FROM e GROUP BY ALL),
i AS (SELECT server_id, snapshot_ts, b AS session_id, count(DISTINCT session_id) AS n FROM e GROUP BY ALL),
k AS (SELECT server_id, snapshot_ts, session_id FROM o UNION SELECT server_id, snapshot_ts, session_id FROM i),
s AS (SELECT DISTINCT server_id, snapshot_ts, session_id FROM session_samples)
SELECT k.server_id, k.snapshot_ts, k.session_id, o.blocking_session_id, coalesce(i.n, 0) AS direct_blocked_count,
       coalesce(i.n, 0) > 0 AS is_blocker, o.blocking_session_id IS NOT NULL AS is_blocked,
       coalesce(i.n, 0) > 0 AND o.blocking_session_id IS NULL AS is_head
FROM k JOIN s USING (server_id, snapshot_ts, session_id)
LEFT JOIN o USING (server_id, snapshot_ts, session_id) LEFT JOIN i USING (server_id, snapshot_ts, session_id)
"""

OPEN_TRANSACTIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples),
h AS (SELECT * FROM s WHERE EXISTS (SELECT 1 FROM request_samples r WHERE r.server_id = s.server_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id)),
t AS (SELECT server_id, snapshot_ts, session_id, login_name, host_name, unnest(transactions) AS t FROM h),
n AS (SELECT server_id, database_id, arg_max(name, snapshot_ts) AS database_name FROM database_catalog GROUP BY ALL)
SELECT t.server_id, t.snapshot_ts, t.session_id, t.t.transaction_id, t.t.database_id, n.database_name, t.t.transaction_begin_time,
       CAST(floor((epoch_us(t.snapshot_ts) - epoch_us(t.t.transaction_begin_time)) / 1000000) AS BIGINT) AS age_seconds,
       t.login_name, t.host_name
FROM t LEFT JOIN n ON n.server_id = t.server_id AND n.database_id = t.t.database_id
WHERE t.t.transaction_state = 2 AND t.t.is_user_transaction = true
"""

PAGE_WAIT_RESOURCES_SQL = """
WITH w AS (SELECT DISTINCT * FROM waiting_samples
           WHERE (starts_with(wait_type, 'PAGELATCH_') OR starts_with(wait_type, 'PAGEIOLATCH_'))
             AND regexp_matches(resource_description, '^\\d+:\\d+:\\d+$')),
p AS (SELECT server_id, snapshot_ts, waiting_task_address, session_id, wait_type,
             CAST(split_part(resource_description, ':', 1) AS BIGINT) AS database_id,
             CAST(split_part(resource_description, ':', 2) AS BIGINT) AS file_id,
             CAST(split_part(resource_description, ':', 3) AS BIGINT) AS p FROM w),
n AS (SELECT server_id, database_id, arg_max(name, snapshot_ts) AS database_name FROM database_catalog GROUP BY ALL)
SELECT p.server_id, p.snapshot_ts, waiting_task_address, session_id, wait_type, p.database_id, file_id, p AS page_id,
       CASE WHEN p = 1 OR p % 8088 = 0 THEN 'PFS' WHEN p = 2 OR p % 511232 = 0 THEN 'GAM'
            WHEN p = 3 OR (p - 1) % 511232 = 0 THEN 'SGAM' WHEN (p - 6) % 511232 = 0 THEN 'DCM'
            WHEN (p - 7) % 511232 = 0 THEN 'BCM' ELSE '*' END AS page_type, n.database_name
FROM p LEFT JOIN n USING (server_id, database_id)
"""

CHECK_NUMA_AFFINITY_SQL = """
WITH s AS (SELECT server_id, snapshot_ts, unnest(schedulers) AS x FROM (SELECT DISTINCT * FROM server_samples)),
n AS (SELECT server_id, snapshot_ts, x.parent_node_id AS node, count(*) FILTER (WHERE x.is_online = true) AS online
      FROM s WHERE x.scheduler_id < 255 AND x.parent_node_id < 64 GROUP BY ALL),
a AS (SELECT server_id, snapshot_ts, count(*) AS numa_nodes, count(*) FILTER (WHERE online = 1) AS nodes_one_cpu,
             count(*) FILTER (WHERE online = 0) AS nodes_no_cpu FROM n GROUP BY ALL)
SELECT *, CASE WHEN nodes_one_cpu > 0 THEN 'WARNING_ONE_CPU' WHEN nodes_no_cpu > 0 THEN 'WARNING_NO_CPU' ELSE 'OK' END AS verdict
FROM a WHERE numa_nodes >= 2
"""

MODULE_STATS_SQL = """
WITH m AS (SELECT * FROM cache_stats WHERE kind IN ('procedure', 'trigger', 'function')),
n AS (SELECT server_id, database_id, arg_max(name, snapshot_ts) AS database_name FROM database_catalog GROUP BY ALL)
SELECT m.server_id, snapshot_ts, kind, m.database_id,
       CASE WHEN m.database_id = 32767 THEN 'Resource' ELSE n.database_name END AS database_name,
       CASE WHEN m.database_id = 32767 THEN NULL ELSE object_id END AS object_id,
       cached_time, last_execution_time, execution_count,
       CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END AS avg_worker_time, last_worker_time, min_worker_time, max_worker_time,
       CASE WHEN execution_count <> 0 THEN total_logical_reads // execution_count END AS avg_logical_reads, last_logical_reads, min_logical_reads, max_logical_reads,
       CASE WHEN execution_count <> 0 THEN total_physical_reads // execution_count END AS avg_physical_reads, last_physical_reads, min_physical_reads, max_physical_reads,
       CASE WHEN execution_count <> 0 THEN total_logical_writes // execution_count END AS avg_logical_writes, last_logical_writes, min_logical_writes, max_logical_writes,
       CASE WHEN execution_count <> 0 THEN total_elapsed_time // execution_count END AS avg_elapsed_time, last_elapsed_time
FROM m LEFT JOIN n ON n.server_id = m.server_id AND n.database_id = m.database_id
"""

ADMIN_CONNECTION_USE_SQL = """
WITH s AS (SELECT DISTINCT server_id, snapshot_ts, collector_session_id FROM server_samples),
c AS (SELECT server_id, snapshot_ts, value_in_use FROM config_samples WHERE name = 'remote admin connections'),
d AS (SELECT s.server_id, s.snapshot_ts, arg_max(c.value_in_use, c.snapshot_ts) AS v
      FROM s JOIN c ON c.server_id = s.server_id AND c.snapshot_ts <= s.snapshot_ts GROUP BY ALL),
h AS (SELECT s.server_id, s.snapshot_ts, min(x.session_id) AS dac_session_id FROM s JOIN session_samples x
      ON x.server_id = s.server_id AND x.snapshot_ts = s.snapshot_ts AND x.endpoint_id = 1
      AND (s.collector_session_id IS NULL OR x.session_id <> s.collector_session_id) GROUP BY ALL)
SELECT s.server_id, s.snapshot_ts, d.v = 1 AS dac_enabled, h.dac_session_id
FROM s LEFT JOIN d USING (server_id, snapshot_ts) LEFT JOIN h USING (server_id, snapshot_ts)
"""

SESSION_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples), r AS (SELECT DISTINCT * FROM request_samples),
j AS (SELECT s.server_id, s.snapshot_ts, s.session_id, r.request_id, s.login_time,
             CASE WHEN r.request_id IS NOT NULL THEN r.status ELSE s.status END AS status,
             s.login_name, s.host_name, s.program_name,
             CASE WHEN r.request_id IS NOT NULL THEN r.database_id ELSE s.database_id END AS database_id,
             CASE WHEN r.request_id IS NOT NULL THEN r.cpu_time ELSE s.cpu_time END AS cpu_time,
             CASE WHEN r.request_id IS NOT NULL THEN r.reads ELSE s.reads END AS reads,
             CASE WHEN r.request_id IS NOT NULL THEN r.logical_reads ELSE s.logical_reads END AS logical_reads,
             CASE WHEN r.request_id IS NOT NULL THEN r.writes ELSE s.writes END AS writes,
             coalesce(r.start_time, CASE WHEN CAST(s.last_request_end_time AS DATE) <> DATE '1900-01-01' THEN s.last_request_end_time END, s.login_time) AS start_time
      FROM s LEFT JOIN r ON r.server_id = s.server_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id AND r.start_time >= s.login_time)
SELECT *, CAST(greatest(floor((epoch_us(snapshot_ts) - epoch_us(start_time)) / 1000), 0) AS BIGINT) AS elapsed_ms FROM j
"""

CONFIG_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT * FROM config_samples QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY server_id)),
n AS (SELECT configuration_id, value_in_use, count(*) AS n FROM c GROUP BY ALL),
f AS (SELECT configuration_id, value_in_use AS fleet_value, n AS servers_with_fleet_value, sum(n) OVER (PARTITION BY configuration_id) AS servers
      FROM n QUALIFY row_number() OVER (PARTITION BY configuration_id ORDER BY n DESC, value_in_use) = 1)
SELECT server_id, configuration_id, name, value_in_use, fleet_value, servers, servers_with_fleet_value, n AS servers_with_this_value,
       value <> value_in_use AS is_pending
FROM c JOIN f USING (configuration_id) JOIN n USING (configuration_id, value_in_use) WHERE value_in_use <> fleet_value
"""

STATEMENT_REGRESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM cache_stats WHERE kind = 'statement'),
b AS (SELECT *, lag(cached_time) OVER w AS b_cached, lag(plan_handle) OVER w AS b_plan, lag(execution_count) OVER w AS b_n,
             lag(total_elapsed_time) OVER w AS b_elapsed, lag(total_worker_time) OVER w AS b_worker, lag(total_logical_reads) OVER w AS b_reads
      FROM s WINDOW w AS (PARTITION BY server_id, sql_handle, statement_start_offset ORDER BY snapshot_ts)),
r AS (SELECT *, cached_time <> b_cached OR execution_count < b_n AS restarted FROM b WHERE b_n IS NOT NULL),
d AS (SELECT *, CASE WHEN restarted THEN 0 ELSE 1 END AS k, execution_count - k * b_n AS executions FROM r)
SELECT server_id, snapshot_ts, sql_handle, statement_start_offset, executions, restarted, plan_handle <> b_plan AS plan_changed,
       (total_elapsed_time - k * b_elapsed) / executions AS avg_elapsed_us, (total_worker_time - k * b_worker) / executions AS avg_worker_us,
       (total_logical_reads - k * b_reads) / executions AS avg_logical_reads, b_elapsed / nullif(b_n, 0) AS base_elapsed_us,
       b_worker / nullif(b_n, 0) AS base_worker_us, b_reads / nullif(b_n, 0) AS base_logical_reads, avg_elapsed_us / nullif(base_elapsed_us, 0) AS elapsed_ratio
FROM d WHERE executions > 0
"""

STORAGE_FORECAST_SQL = """
WITH c AS (SELECT * FROM database_catalog QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY server_id)),
f AS (SELECT server_id, database_id, unnest(files) AS f FROM c),
v AS (SELECT server_id, f.volume_mount_point AS volume_mount_point, max(f.volume_available_bytes) // 1048576 AS free_mb
      FROM f WHERE f.volume_mount_point IS NOT NULL GROUP BY ALL),
e AS (SELECT DISTINCT * EXCLUDE snapshot_ts FROM trace_events WHERE event_class BETWEEN 92 AND 95),
g AS (SELECT x.server_id, x.volume_mount_point, count(*) AS events, sum(coalesce(integer_data, 0)) * 8 / 1024.0 AS growth_mb
      FROM e JOIN (SELECT DISTINCT server_id, database_id, f.name AS file_name, f.volume_mount_point AS volume_mount_point FROM f) x
        USING (server_id, database_id, file_name) GROUP BY ALL),
t AS (SELECT server_id, (epoch_us(max(snapshot_ts)) - epoch_us(min(start_time))) / 86400000000.0 AS days FROM trace_events GROUP BY server_id)
SELECT server_id, volume_mount_point, free_mb, coalesce(events, 0) AS events, coalesce(growth_mb, 0) AS growth_mb, days,
       coalesce(growth_mb, 0) / nullif(days, 0) AS growth_mb_per_day, CASE WHEN growth_mb_per_day > 0 THEN free_mb / growth_mb_per_day END AS days_left
FROM v LEFT JOIN g USING (server_id, volume_mount_point) LEFT JOIN t USING (server_id)
"""

RECOVERY_EXPOSURE_SQL = """
WITH d AS (SELECT DISTINCT server_id, snapshot_ts, database_id, name, recovery_model_desc, backups FROM database_catalog
           WHERE database_id <> 2 AND source_database_id IS NULL
             AND (server_id, snapshot_ts) IN (SELECT (server_id, max(snapshot_ts)) FROM database_catalog GROUP BY server_id)),
b AS (SELECT DISTINCT server_id, database_id, b.type AS type, b.backup_start_date AS s, b.backup_finish_date AS f, b.backup_size AS size, b.compressed_backup_size
      FROM (SELECT server_id, database_id, unnest(backups) AS b FROM d)
      WHERE NOT b.is_copy_only AND b.backup_start_date IS NOT NULL AND b.backup_finish_date IS NOT NULL),
full_backup AS (SELECT * FROM b WHERE type IN ('D', 'F', 'P') QUALIFY row_number() OVER (PARTITION BY server_id, database_id ORDER BY s DESC, f DESC, size DESC) = 1),
differential AS (SELECT b.* FROM b JOIN full_backup x USING (server_id, database_id) WHERE b.type = 'I' AND b.s > x.s
                 QUALIFY row_number() OVER (PARTITION BY server_id, database_id ORDER BY b.s DESC, b.f DESC, b.size DESC) = 1),
logs AS (SELECT b.* FROM b JOIN full_backup x USING (server_id, database_id) LEFT JOIN differential y USING (server_id, database_id)
         WHERE b.type = 'L' AND b.s > coalesce(y.s, x.s)),
u AS (SELECT server_id, database_id, sum(coalesce(size, 0)) / 1048576.0 AS restore_mb, max(f) AS recoverable_to, count(*) FILTER (type = 'L') AS logs
      FROM (FROM full_backup UNION ALL FROM differential UNION ALL FROM logs) GROUP BY ALL)
SELECT d.server_id, d.database_id, name AS database_name, recovery_model_desc, x.s AS full_start, y.s AS differential_start, coalesce(logs, 0) AS logs,
       restore_mb, recoverable_to, CAST(floor((epoch_us(snapshot_ts) - epoch_us(recoverable_to)) / 60000000) AS BIGINT) AS exposed_minutes
FROM d LEFT JOIN full_backup x USING (server_id, database_id) LEFT JOIN differential y USING (server_id, database_id) LEFT JOIN u USING (server_id, database_id)
"""


ORACLE_SQL: dict[str, str] = {
    "config_drift": CONFIG_DRIFT_SQL,
    "statement_regressions": STATEMENT_REGRESSIONS_SQL,
    "storage_forecast": STORAGE_FORECAST_SQL,
    "recovery_exposure": RECOVERY_EXPOSURE_SQL,
    "server_uptime": SERVER_UPTIME_SQL,
    "server_profile": SERVER_PROFILE_SQL,
    "check_firmware": CHECK_FIRMWARE_SQL,
    "check_locked_pages": CHECK_LOCKED_PAGES_SQL,
    "memory_summary": MEMORY_SUMMARY_SQL,
    "configuration_listing": CONFIGURATION_LISTING_SQL,
    "database_files": DATABASE_FILES_SQL,
    "database_sizes": DATABASE_SIZES_SQL,
    "disk_space": DISK_SPACE_SQL,
    "backups_since_full": BACKUPS_SINCE_FULL_SQL,
    "thread_usage": THREAD_USAGE_SQL,
    "threadpool_waits": THREADPOOL_WAITS_SQL,
    "resource_semaphores": RESOURCE_SEMAPHORES_SQL,
    "memory_clerks": MEMORY_CLERKS_SQL,
    "lock_summary": LOCK_SUMMARY_SQL,
    "tempdb_usage": TEMPDB_USAGE_SQL,
    "session_options": SESSION_OPTIONS_SQL,
    "invoice_line_profit": INVOICE_LINE_PROFIT_SQL,
    "skewed_lookup": SKEWED_LOOKUP_SQL,
    "top_statements_by_cpu": TOP_STATEMENTS_BY_CPU_SQL,
    "cpu_requests": CPU_REQUESTS_SQL,
    "longest_wait_per_task": LONGEST_WAIT_PER_TASK_SQL,
    "blocking_report": BLOCKING_REPORT_SQL,
    "open_transactions": OPEN_TRANSACTIONS_SQL,
    "page_wait_resources": PAGE_WAIT_RESOURCES_SQL,
    "check_numa_affinity": CHECK_NUMA_AFFINITY_SQL,
    "module_stats": MODULE_STATS_SQL,
    "admin_connection_use": ADMIN_CONNECTION_USE_SQL,
    "session_activity": SESSION_ACTIVITY_SQL,
}

_SCHEDULER_COUNTS = """
s AS (SELECT DISTINCT * FROM server_samples),
p AS (SELECT server_id, snapshot_ts, version_int, socket_count,
             len(list_filter(schedulers, lambda x: x.scheduler_id < 255 AND x.parent_node_id < 64)) AS cpus,
             len(list_filter(schedulers, lambda x: x.scheduler_id < 255 AND x.parent_node_id < 64 AND x.is_online)) AS a,
             len(list_distinct(list_transform(list_filter(schedulers, lambda x: x.scheduler_id < 255 AND x.parent_node_id < 64), lambda x: x.parent_node_id))) AS nodes
      FROM s)
"""


def _setting_as_of(name: str, alias: str) -> str:
    return f"""
{alias} AS (SELECT p.server_id, p.snapshot_ts, arg_max(c.value_in_use, c.snapshot_ts) AS v
      FROM (SELECT DISTINCT server_id, snapshot_ts FROM server_samples) p
      JOIN (SELECT DISTINCT server_id, snapshot_ts FROM config_samples) cs ON cs.server_id = p.server_id AND cs.snapshot_ts <= p.snapshot_ts
      LEFT JOIN config_samples c ON c.server_id = cs.server_id AND c.snapshot_ts = cs.snapshot_ts AND c.name = '{name}'
      WHERE cs.snapshot_ts = (SELECT max(x.snapshot_ts) FROM config_samples x WHERE x.server_id = p.server_id AND x.snapshot_ts <= p.snapshot_ts)
      GROUP BY ALL)"""


CHECK_MAXDOP_SQL = f"""
WITH {_SCHEDULER_COUNTS},{_setting_as_of('max degree of parallelism', 'cur')},
r AS (SELECT p.*, cur.v AS current_maxdop, CASE WHEN nodes > 0 THEN CAST(ceil(cpus / nodes) AS BIGINT) END AS c,
             CASE WHEN nodes > 0 THEN CAST(ceil(cpus / nodes / 2) AS BIGINT) END AS half
      FROM p LEFT JOIN cur USING (server_id, snapshot_ts)),
q AS (SELECT *, CASE WHEN nodes = 1 THEN least(a, 8)
                     WHEN nodes > 1 AND (version_int >> 24) >= 13 THEN CASE WHEN c <= 15 THEN c ELSE half END
                     WHEN nodes > 1 THEN least(c, 8) END AS uncapped FROM r)
SELECT server_id, snapshot_ts, cpus, a AS affined_cpus, nodes AS numa_nodes,
       CASE WHEN nodes > 1 AND (version_int >> 24) >= 13 AND c > 15 THEN least(half, 16) ELSE uncapped END AS recommended_maxdop,
       current_maxdop,
       CASE WHEN current_maxdop IS NULL THEN NULL WHEN current_maxdop > a THEN 'WARNING'
            WHEN nodes = 1 AND a <= 8 THEN CASE WHEN current_maxdop = 0 OR current_maxdop = a THEN 'OK' ELSE 'WARNING' END
            WHEN current_maxdop = 0 OR current_maxdop > uncapped THEN 'WARNING' ELSE 'OK' END AS verdict
FROM q
"""

PROCESSOR_SUMMARY_SQL = f"""
WITH {_SCHEDULER_COUNTS},{_setting_as_of('affinity mask', 'm1')},{_setting_as_of('affinity64 mask', 'm2')}
SELECT server_id, snapshot_ts, cpus, a AS online_cpus, nodes AS numa_nodes, socket_count AS sockets,
       m1.v AS affinity_mask, m2.v AS affinity64_mask
FROM p LEFT JOIN m1 USING (server_id, snapshot_ts) LEFT JOIN m2 USING (server_id, snapshot_ts)
"""

RECOMMEND_MAX_MEMORY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM server_samples),{_setting_as_of('max server memory (MB)', 'cur')},
b AS (SELECT server_id, snapshot_ts, total_physical_kb // 1024 AS ram_mb, edition_id, engine_edition,
             total_physical_kb // 1024
             - CASE WHEN total_physical_kb // 1024 <= 2048 THEN 512 WHEN total_physical_kb // 1024 <= 4096 THEN 819
                    WHEN total_physical_kb // 1024 <= 8192 THEN 1228 WHEN total_physical_kb // 1024 <= 12288 THEN 2048
                    WHEN total_physical_kb // 1024 <= 24576 THEN 2560 WHEN total_physical_kb // 1024 <= 32768 THEN 3072 ELSE 4096 END
             - max_workers_count * CASE arch WHEN 32 THEN 0.5 WHEN 64 THEN 2.0 WHEN 128 THEN 4.0 END
             - CASE WHEN arch = 32 THEN 256 ELSE 0 END AS base
      FROM s),
r AS (SELECT b.*, CAST(CASE WHEN ram_mb <= 32768 THEN base
                            WHEN edition_id IN (284895786, 1293598313) THEN least(base, 65536)
                            WHEN edition_id = -1534726760 THEN least(base, 131072)
                            WHEN engine_edition IN (3, 8) THEN base END AS DOUBLE) AS recommended_mb, cur.v AS current_mb
      FROM b LEFT JOIN cur USING (server_id, snapshot_ts))
SELECT server_id, snapshot_ts, ram_mb, recommended_mb, current_mb,
       CASE WHEN current_mb IS NULL OR recommended_mb IS NULL THEN NULL WHEN current_mb > recommended_mb THEN 'WARNING' ELSE 'OK' END AS verdict
FROM r
"""

HISTORICAL_AVG_ELAPSED_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_samples WHERE sql_handle IS NOT NULL),
c AS (SELECT DISTINCT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, snapshot_ts AS cts,
             total_elapsed_time, execution_count FROM cache_stats WHERE kind = 'statement'),
m AS (SELECT r.server_id, r.snapshot_ts, r.session_id, r.request_id, arg_max(c.total_elapsed_time, c.cts) AS t, arg_max(c.execution_count, c.cts) AS n
      FROM r LEFT JOIN c ON c.server_id = r.server_id AND c.sql_handle = r.sql_handle AND c.plan_handle = r.plan_handle
           AND c.statement_start_offset = r.statement_start_offset AND c.statement_end_offset = r.statement_end_offset AND c.cts <= r.snapshot_ts
      GROUP BY ALL)
SELECT server_id, snapshot_ts, session_id, request_id, CASE WHEN n <> 0 THEN t // n // 1000 END AS avg_elapsed_ms FROM m
"""

SNAPSHOT_DELTAS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_samples),
c AS (SELECT server_id, snapshot_ts, session_id, request_id, start_time, reads, logical_reads, writes, cpu_time,
             granted_query_memory AS used_memory,
             task_space.user_objects_alloc_page_count + task_space.internal_objects_alloc_page_count AS ta,
             task_space.user_objects_alloc_page_count + task_space.internal_objects_alloc_page_count
               - task_space.user_objects_dealloc_page_count - task_space.internal_objects_dealloc_page_count AS tc,
             list_sum(list_filter(list_transform(tasks, lambda x: x.context_switches_count), lambda v: v IS NOT NULL)) AS cs,
             list_sum(list_filter(list_transform(tasks, lambda x: x.usermode_time_ms + x.kernel_time_ms), lambda v: v IS NOT NULL)) AS th
      FROM r),
sv AS (SELECT DISTINCT server_id, snapshot_ts FROM server_samples),
pv AS (SELECT k.server_id, k.snapshot_ts, (SELECT max(sv.snapshot_ts) FROM sv WHERE sv.server_id = k.server_id AND sv.snapshot_ts < k.snapshot_ts) AS prev_ts
       FROM (SELECT DISTINCT server_id, snapshot_ts FROM r) k),
j AS (SELECT c.server_id, c.snapshot_ts, c.session_id, c.request_id,
             c.reads - p.reads AS d_reads, c.logical_reads - p.logical_reads AS d_lr, c.writes - p.writes AS d_w,
             c.cpu_time - p.cpu_time AS d_cpu, c.th - p.th AS d_th, c.used_memory - p.used_memory AS d_mem,
             c.ta - p.ta AS d_ta, c.tc - p.tc AS d_tc, c.cs - p.cs AS d_cs
      FROM c JOIN pv USING (server_id, snapshot_ts)
      LEFT JOIN c p ON p.server_id = c.server_id AND p.snapshot_ts = pv.prev_ts AND p.session_id = c.session_id
                   AND p.request_id = c.request_id AND p.start_time = c.start_time)
SELECT server_id, snapshot_ts, session_id, request_id,
       CASE WHEN d_reads >= 0 THEN d_reads END AS reads_delta, CASE WHEN d_lr >= 0 THEN d_lr END AS logical_reads_delta,
       CASE WHEN d_w >= 0 THEN d_w END AS writes_delta,
       CASE WHEN (CASE WHEN d_th > 0 AND (d_th > d_cpu) THEN d_th ELSE d_cpu END) >= 0
            THEN (CASE WHEN d_th > 0 AND (d_th > d_cpu) THEN d_th ELSE d_cpu END) END AS cpu_delta,
       CASE WHEN d_mem >= 0 THEN d_mem END AS used_memory_delta, CASE WHEN d_ta >= 0 THEN d_ta END AS tempdb_alloc_delta,
       d_tc AS tempdb_current_delta, CASE WHEN d_cs >= 0 THEN d_cs END AS context_switches_delta
FROM j
"""

TASK_METRICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_samples), s AS (SELECT DISTINCT server_id, snapshot_ts, ms_ticks FROM server_samples)
SELECT r.server_id, r.snapshot_ts, r.session_id, r.request_id, len(tasks) AS task_count,
       list_sum(list_filter(list_transform(tasks, lambda x: x.pending_io_count), lambda v: v IS NOT NULL)) AS pending_io,
       list_sum(list_filter(list_transform(tasks, lambda x: x.context_switches_count), lambda v: v IS NOT NULL)) AS context_switches,
       list_sum(list_filter(list_transform(tasks, lambda x: x.usermode_time_ms + x.kernel_time_ms), lambda v: v IS NOT NULL)) AS thread_cpu_ms,
       list_max(list_filter(list_transform(list_filter(tasks, lambda x: x.task_state = 'RUNNABLE'), lambda x: s.ms_ticks - x.wait_resumed_ms_ticks), lambda v: v IS NOT NULL)) AS max_runnable_ms
FROM r LEFT JOIN s USING (server_id, snapshot_ts)
"""

TOP_WAIT_PER_REQUEST_SQL = """
WITH w AS (SELECT DISTINCT * FROM waiting_samples WHERE session_id IS NOT NULL),
b AS (SELECT *, coalesce(wait_type = 'CXPACKET' OR wait_duration_ms = 0, false) AS blank FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts, session_id
          ORDER BY blank, coalesce(starts_with(wait_type, 'LCK_M_'), false) DESC, wait_duration_ms DESC NULLS LAST,
                   blocking_session_id DESC NULLS LAST, exec_context_id NULLS LAST, waiting_task_address) AS rn FROM b)
SELECT server_id, snapshot_ts, session_id,
       CASE WHEN NOT blank THEN wait_type END AS wait_type, CASE WHEN NOT blank THEN wait_duration_ms END AS wait_duration_ms,
       CASE WHEN NOT blank THEN blocking_session_id END AS blocking_session_id,
       CASE WHEN NOT blank THEN resource_description END AS resource_description,
       CASE WHEN NOT blank THEN '(' || wait_duration_ms || 'ms)' || wait_type END AS wait_text
FROM r WHERE rn = 1
"""

WAIT_SUMMARY_SQL = """
WITH t AS (SELECT server_id, snapshot_ts, session_id, wait_type, waiting_task_address, max(wait_duration_ms) AS d
           FROM waiting_samples WHERE session_id IS NOT NULL AND wait_duration_ms > 0 GROUP BY ALL),
y AS (SELECT server_id, snapshot_ts, session_id, wait_type, count(*) AS n, min(d) AS mn, max(d) AS mx, sum(d) // count(*) AS av
      FROM t GROUP BY ALL),
e AS (SELECT *, '(' || n || 'x: ' || CASE WHEN mn = mx THEN CAST(mn AS VARCHAR) WHEN n = 2 THEN mn || '/' || mx ELSE mn || '/' || av || '/' || mx END
                || 'ms)' || coalesce(wait_type, '') AS entry FROM y)
SELECT server_id, snapshot_ts, session_id, string_agg(entry, ', ' ORDER BY n DESC, wait_type NULLS FIRST) AS wait_info,
       count(DISTINCT wait_type) AS wait_types
FROM e GROUP BY ALL
"""

TRANSACTION_LOG_WRITES_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples),
t AS (SELECT server_id, snapshot_ts, session_id, unnest(transactions) AS t FROM s),
k AS (SELECT * FROM t WHERE t.database_id <> 32767 AND t.transaction_begin_time <= snapshot_ts),
n AS (SELECT server_id, database_id, arg_max(name, snapshot_ts) AS database_name FROM database_catalog GROUP BY ALL),
d AS (SELECT k.server_id, snapshot_ts, session_id, k.t.database_id AS database_id, min(k.t.transaction_begin_time) AS b,
             sum(k.t.log_record_count) AS rec, sum(k.t.log_bytes_used) AS bytes FROM k GROUP BY ALL),
e AS (SELECT d.*, coalesce(n.database_name, CAST(d.database_id AS VARCHAR)) AS nm FROM d LEFT JOIN n USING (server_id, database_id))
SELECT server_id, snapshot_ts, session_id, min(b) AS tran_start_time,
       string_agg(nm || ': ' || rec || ' (' || (bytes // 1024) || ' kB)', ', ' ORDER BY nm) AS tran_log_writes
FROM e GROUP BY ALL
"""

AGENT_JOB_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples WHERE starts_with(lower(program_name), 'sqlagent - tsql jobstep (job 0x')),
h AS (SELECT *, lower(regexp_extract(program_name, '(?i)^SQLAgent - TSQL JobStep \\(Job 0x([0-9a-f]{32})', 1)) AS x FROM s)
SELECT server_id, snapshot_ts, session_id,
       CASE WHEN length(x) = 32 THEN substr(x, 7, 2) || substr(x, 5, 2) || substr(x, 3, 2) || substr(x, 1, 2) || '-' ||
            substr(x, 11, 2) || substr(x, 9, 2) || '-' || substr(x, 15, 2) || substr(x, 13, 2) || '-' ||
            substr(x, 17, 4) || '-' || substr(x, 21, 12) END AS job_id,
       CASE WHEN regexp_matches(program_name, ': Step ([^)]*)\\)') THEN TRY_CAST(regexp_extract(program_name, ': Step ([^)]*)\\)', 1) AS BIGINT) END AS step_id
FROM h
"""

DATABASE_SCOPE_SQL = """
SELECT server_id, snapshot_ts, database_id, name, replica_role,
       coalesce(state = 0 AND database_id >= 5 AND NOT coalesce(replica_role = 'SECONDARY' AND (secondary_allow_connections IS NULL OR secondary_allow_connections = 'NO'), false), false) AS is_inspectable
FROM database_catalog
"""

MEMORY_GRANTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_samples WHERE memory_grant IS NOT NULL),
w AS (SELECT server_id, snapshot_ts, session_id, wait_type, wait_duration_ms,
             row_number() OVER (PARTITION BY server_id, snapshot_ts, session_id ORDER BY wait_duration_ms DESC NULLS LAST, wait_type NULLS LAST) AS rn
      FROM waiting_samples WHERE session_id IS NOT NULL)
SELECT r.server_id, r.snapshot_ts, r.session_id, r.request_id, memory_grant.request_time, memory_grant.grant_time,
       memory_grant.requested_memory_kb / 1024.0 AS requested_mb, memory_grant.granted_memory_kb / 1024.0 AS granted_mb,
       memory_grant.ideal_memory_kb / 1024.0 AS ideal_mb, memory_grant.required_memory_kb / 1024.0 AS required_mb,
       memory_grant.used_memory_kb / 1024.0 AS used_mb, memory_grant.max_used_memory_kb / 1024.0 AS max_used_mb,
       memory_grant.queue_id, memory_grant.wait_order, memory_grant.is_next_candidate, memory_grant.dop, memory_grant.query_cost,
       w.wait_type, w.wait_duration_ms
FROM r LEFT JOIN w ON w.server_id = r.server_id AND w.snapshot_ts = r.snapshot_ts AND w.session_id = r.session_id AND w.rn = 1
"""

WAITER_BLOCKER_PAIRS_SQL = """
WITH w AS (SELECT DISTINCT * FROM waiting_samples WHERE session_id IS NOT NULL AND blocking_session_id IS NOT NULL AND blocking_session_id <> session_id),
s AS (SELECT DISTINCT server_id, snapshot_ts, session_id, login_name, transaction_isolation_level, input_buffer FROM session_samples)
SELECT w.server_id, w.snapshot_ts, w.waiting_task_address, w.session_id AS waiter_session_id, w.blocking_session_id AS blocker_session_id,
       w.wait_type, w.wait_duration_ms, w.resource_description, ws.login_name AS waiter_login, bs.login_name AS blocker_login,
       ws.transaction_isolation_level AS waiter_isolation, bs.transaction_isolation_level AS blocker_isolation, bs.input_buffer AS blocker_text,
       NOT EXISTS (SELECT 1 FROM w x WHERE x.server_id = w.server_id AND x.snapshot_ts = w.snapshot_ts AND x.session_id = w.blocking_session_id) AS is_head_blocker,
       CASE w.blocking_session_id WHEN -2 THEN 'orphaned' WHEN -3 THEN 'deferred' WHEN -4 THEN 'latch' ELSE 'session' END AS blocker_kind
FROM w LEFT JOIN s ws ON ws.server_id = w.server_id AND ws.snapshot_ts = w.snapshot_ts AND ws.session_id = w.session_id
LEFT JOIN s bs ON bs.server_id = w.server_id AND bs.snapshot_ts = w.snapshot_ts AND bs.session_id = w.blocking_session_id
"""

BLOCK_LEADERS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT server_id, snapshot_ts, session_id AS src, blocking_session_id AS dst FROM request_samples
                     WHERE blocking_session_id > 0 AND blocking_session_id <> session_id),
reach(server_id, snapshot_ts, src, dst) AS (
    SELECT * FROM e
    UNION
    SELECT r.server_id, r.snapshot_ts, r.src, e.dst FROM reach r JOIN e ON e.server_id = r.server_id AND e.snapshot_ts = r.snapshot_ts AND e.src = r.dst),
c AS (SELECT server_id, snapshot_ts, dst AS session_id, count(DISTINCT src) AS n FROM reach WHERE src <> dst GROUP BY ALL)
SELECT s.server_id, s.snapshot_ts, s.session_id, coalesce(c.n, 0) AS blocked_count
FROM (SELECT DISTINCT server_id, snapshot_ts, session_id FROM session_samples) s LEFT JOIN c USING (server_id, snapshot_ts, session_id)
"""

ORACLE_SQL.update({
    "check_maxdop": CHECK_MAXDOP_SQL,
    "processor_summary": PROCESSOR_SUMMARY_SQL,
    "recommend_max_memory": RECOMMEND_MAX_MEMORY_SQL,
    "historical_avg_elapsed": HISTORICAL_AVG_ELAPSED_SQL,
    "snapshot_deltas": SNAPSHOT_DELTAS_SQL,
    "task_metrics": TASK_METRICS_SQL,
    "top_wait_per_request": TOP_WAIT_PER_REQUEST_SQL,
    "wait_summary": WAIT_SUMMARY_SQL,
    "transaction_log_writes": TRANSACTION_LOG_WRITES_SQL,
    "agent_job_sessions": AGENT_JOB_SESSIONS_SQL,
    "database_scope": DATABASE_SCOPE_SQL,
    "memory_grants": MEMORY_GRANTS_SQL,
    "waiter_blocker_pairs": WAITER_BLOCKER_PAIRS_SQL,
    "block_leaders": BLOCK_LEADERS_SQL,
})

EXPORT_REPORT_SQL = """
SELECT server_id, snapshot_ts, session_id,
       replace(regexp_replace(input_buffer, '[\\x01-\\x08\\x0B\\x0C\\x0E-\\x1F]', '?', 'g'), chr(0), '') AS input_buffer_clean
FROM (SELECT DISTINCT * FROM session_samples)
"""

BLOCKED_RESOURCES_SQL = """
WITH w AS (SELECT DISTINCT * FROM waiting_samples WHERE starts_with(wait_type, 'LCK_M_')),
p AS (SELECT *, CASE WHEN resource_description IS NOT NULL THEN regexp_extract(resource_description, '^\\s*(\\S+)', 1) END AS lock_type,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)dbid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)dbid=(\\S*)', 2) AS BIGINT) END AS database_id,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)objid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)objid=(\\S*)', 2) AS BIGINT) END AS object_id,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)hobtid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)hobtid=(\\S*)', 2) AS BIGINT) END AS hobt,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)associatedObjectId=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)associatedObjectId=(\\S*)', 2) AS BIGINT) END AS assoc,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)fileid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)fileid=(\\S*)', 2) AS BIGINT) END AS file_id,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)pageid=') THEN TRY_CAST(regexp_extract(resource_description, '(^|\\s)pageid=(\\S*)', 2) AS BIGINT) END AS page_id,
             CASE WHEN regexp_matches(resource_description, '(^|\\s)hash=') THEN regexp_extract(resource_description, '(^|\\s)hash=(\\S*)', 2) END AS app_hash,
             CASE WHEN regexp_matches(resource_description, 'classid=.*? dbid=') THEN regexp_extract(resource_description, 'classid=(.*?) dbid=', 1) END AS metadata_class
      FROM w),
n AS (SELECT server_id, database_id, arg_max(name, snapshot_ts) AS database_name FROM database_catalog GROUP BY ALL)
SELECT p.server_id, snapshot_ts, waiting_task_address, session_id, lock_type, p.database_id, n.database_name, object_id,
       CASE WHEN lock_type IN ('pagelock', 'ridlock') THEN coalesce(assoc, hobt) ELSE hobt END AS hobt_id,
       file_id, page_id, app_hash, metadata_class
FROM p LEFT JOIN n ON n.server_id = p.server_id AND n.database_id = p.database_id
"""

FILTER_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples), r AS (SELECT DISTINCT * FROM request_samples),
a AS (SELECT s.server_id, s.snapshot_ts, s.session_id, r.request_id, s.is_user_process, s.open_transaction_count
      FROM s LEFT JOIN r ON r.server_id = s.server_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id AND r.start_time >= s.login_time),
o AS (SELECT DISTINCT server_id, snapshot_ts, collector_session_id FROM server_samples)
SELECT a.server_id, a.snapshot_ts, a.session_id, a.request_id
FROM a LEFT JOIN o USING (server_id, snapshot_ts)
WHERE (o.collector_session_id IS NULL OR a.session_id <> o.collector_session_id)
  AND coalesce(a.is_user_process, true)
  AND (a.request_id IS NOT NULL OR a.open_transaction_count > 0)
"""

INCLUDE_BLOCKERS_SQL = """
WITH RECURSIVE sel AS (""" + FILTER_SESSIONS_SQL.replace("SELECT a.server_id, a.snapshot_ts, a.session_id, a.request_id", "SELECT DISTINCT a.server_id, a.snapshot_ts, a.session_id") + """),
present AS (SELECT DISTINCT server_id, snapshot_ts, session_id FROM session_samples),
e AS (SELECT DISTINCT server_id, snapshot_ts, session_id, blocking_session_id AS b FROM request_samples
      WHERE blocking_session_id > 0 AND blocking_session_id <> session_id),
walk(server_id, snapshot_ts, session_id) AS (
    SELECT * FROM sel
    UNION
    SELECT w.server_id, w.snapshot_ts, e.b FROM walk w JOIN e ON e.server_id = w.server_id AND e.snapshot_ts = w.snapshot_ts AND e.session_id = w.session_id
    JOIN present p ON p.server_id = w.server_id AND p.snapshot_ts = w.snapshot_ts AND p.session_id = e.b)
SELECT w.server_id, w.snapshot_ts, w.session_id,
       NOT EXISTS (SELECT 1 FROM sel WHERE sel.server_id = w.server_id AND sel.snapshot_ts = w.snapshot_ts AND sel.session_id = w.session_id) AS added
FROM (SELECT DISTINCT * FROM walk) w
"""

ORACLE_SQL.update({
    "export_report": EXPORT_REPORT_SQL,
    "blocked_resources": BLOCKED_RESOURCES_SQL,
    "filter_sessions": FILTER_SESSIONS_SQL,
    "include_blockers": INCLUDE_BLOCKERS_SQL,
})


def _ingest_counts(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, server_id, snapshot_ts, sum(n) AS rows_read, count(*) AS rows_kept
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY ALL"""


SNAPSHOT_INGEST_SQL = "\nUNION ALL\n".join(
    _ingest_counts(t) for t in ("session_samples", "request_samples", "waiting_samples", "lock_samples", "server_samples")
)

ORACLE_SQL["snapshot_ingest"] = SNAPSHOT_INGEST_SQL

MEMORY_NODE_DISTRIBUTION_SQL = """
WITH c AS (SELECT server_id, snapshot_ts, unnest(memory_clerks) AS c FROM (SELECT DISTINCT * FROM server_samples)),
n AS (SELECT server_id, snapshot_ts, c.memory_node_id AS memory_node_id,
             sum(coalesce(c.pages_kb, 0) + coalesce(c.virtual_memory_committed_kb, 0) + coalesce(c.shared_memory_committed_kb, 0)
                 + coalesce(c.awe_allocated_kb, 0)) AS kb FROM c GROUP BY ALL)
SELECT server_id, snapshot_ts, memory_node_id, CAST(kb // 1024 AS BIGINT) AS memory_mb,
       round(kb * 100.0 / sum(kb) OVER (PARTITION BY server_id, snapshot_ts), 2) AS share_pct
FROM n
"""

ORACLE_SQL["memory_node_distribution"] = MEMORY_NODE_DISTRIBUTION_SQL

FILTER_CONTAINS_SQL = """
WITH s AS (SELECT DISTINCT * FROM session_samples), r AS (SELECT DISTINCT * FROM request_samples),
a AS (SELECT s.server_id, s.snapshot_ts, s.session_id, r.request_id, s.program_name,
             coalesce(r.start_time, CASE WHEN CAST(s.last_request_end_time AS DATE) <> DATE '1900-01-01' THEN s.last_request_end_time END, s.login_time) AS start_time
      FROM s LEFT JOIN r ON r.server_id = s.server_id AND r.snapshot_ts = s.snapshot_ts AND r.session_id = s.session_id AND r.start_time >= s.login_time)
SELECT server_id, snapshot_ts,
       row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY start_time NULLS FIRST, session_id, request_id NULLS FIRST) AS pos,
       session_id, request_id, start_time
FROM a WHERE contains(lower(program_name), 'api')
"""

ORACLE_SQL["filter_contains"] = FILTER_CONTAINS_SQL

HEAD_BLOCKERS_SQL = """
WITH RECURSIVE nxt AS (
    SELECT server_id, snapshot_ts, session_id, min(blocking_session_id) AS target FROM request_samples
    WHERE blocking_session_id > 0 AND blocking_session_id <> session_id GROUP BY ALL),
walk(server_id, snapshot_ts, start_id, cur, depth, seen, looped) AS (
    SELECT server_id, snapshot_ts, session_id, target, 1, [session_id], target = session_id FROM nxt
    UNION ALL
    SELECT w.server_id, w.snapshot_ts, w.start_id, n.target, w.depth + 1, list_append(w.seen, w.cur), list_contains(list_append(w.seen, w.cur), n.target)
    FROM walk w JOIN nxt n ON n.server_id = w.server_id AND n.snapshot_ts = w.snapshot_ts AND n.session_id = w.cur
    WHERE NOT w.looped),
ends AS (
    SELECT w.*, NOT EXISTS (SELECT 1 FROM nxt n WHERE n.server_id = w.server_id AND n.snapshot_ts = w.snapshot_ts AND n.session_id = w.cur) AS at_head
    FROM walk w)
SELECT server_id, snapshot_ts, start_id AS session_id,
       max(CASE WHEN at_head AND NOT looped THEN cur END) AS head_session_id,
       max(CASE WHEN at_head AND NOT looped THEN depth END) AS depth,
       NOT bool_or(at_head AND NOT looped) AS in_cycle
FROM ends GROUP BY ALL
"""

ORACLE_SQL["head_blockers"] = HEAD_BLOCKERS_SQL
