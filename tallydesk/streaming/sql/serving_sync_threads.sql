SELECT thread_id AS id, company_id, customer_id, tenant_id, company_tier, channel, priority, status, label,
    assigned_agent_id, assigned_agent_name, is_resolved::INTEGER AS is_resolved, is_escalated::INTEGER AS is_escalated,
    is_high_priority::INTEGER AS is_high_priority, COLUMNS('^(.*_mins)$')::FLOAT AS '\1',
    message_count, created_at, updated_at
FROM stg_threads
