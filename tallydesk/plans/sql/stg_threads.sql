SELECT id AS thread_id, * EXCLUDE (id, is_escalated, created_at, updated_at, resolved_at, synced_at),
    status = 'done' AS is_resolved, is_escalated, priority = 'urgent' OR priority = 'high' AS is_high_priority,
    assigned_agent_id IS NOT NULL AS is_assigned, created_at, updated_at, resolved_at,
    date_trunc('week', created_at)::DATE AS created_week, date_trunc('month', created_at)::DATE AS created_month
FROM (SELECT unnest(arg_max(v, (updated_at, synced_at))) FROM raw_threads v GROUP BY id)
