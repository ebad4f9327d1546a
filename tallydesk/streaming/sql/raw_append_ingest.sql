WITH arrivals(source_table, id, changed_at, synced_at) AS (
    SELECT 'raw_companies', id, updated_at, synced_at FROM raw_companies
    UNION ALL SELECT 'raw_tenants', id, updated_at, synced_at FROM raw_tenants
    UNION ALL SELECT 'raw_customers', id, updated_at, synced_at FROM raw_customers
    UNION ALL SELECT 'raw_threads', id, updated_at, synced_at FROM raw_threads
    UNION ALL SELECT 'raw_thread_events', id, occurred_at, synced_at FROM raw_thread_events
    UNION ALL SELECT 'raw_sla_breaches', id, breached_at, synced_at FROM raw_sla_breaches
)
SELECT source_table, synced_at::DATE AS sync_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(changed_at) AS oldest_change, max(changed_at) AS newest_change
FROM arrivals
GROUP BY ALL
