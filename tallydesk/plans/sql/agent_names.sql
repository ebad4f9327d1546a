-- The name on each agent's most recently updated thread that has one.
SELECT assigned_agent_id AS agent_id,
    first(assigned_agent_name ORDER BY assigned_agent_name IS NULL, updated_at DESC, assigned_agent_name DESC)
        AS agent_name
FROM stg_threads
WHERE is_assigned
GROUP BY ALL
