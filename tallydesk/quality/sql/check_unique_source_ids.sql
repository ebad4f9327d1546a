SELECT source_table, id, count(*) AS row_count, min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at
FROM (
    SELECT 'raw_thread_events' AS source_table, id, synced_at FROM raw_thread_events
    UNION ALL SELECT 'raw_sla_breaches', id, synced_at FROM raw_sla_breaches
)
GROUP BY ALL
HAVING count(*) > 1
