WITH states AS (
    SELECT midnight::DATE AS backlog_date, assigned_agent_id AS agent_id, status, priority
    FROM raw_threads,
        generate_series(date_trunc('day', updated_at), TIMESTAMP '2025-03-27', INTERVAL 1 DAY) days(midnight)
    QUALIFY row_number() OVER (PARTITION BY id, midnight ORDER BY updated_at DESC, synced_at DESC) = 1
)
SELECT backlog_date, agent_id, count(*) AS open_threads,
    count(*) FILTER (priority IN ('urgent', 'high')) AS open_high_priority
FROM states
WHERE status <> 'done'
GROUP BY ALL
