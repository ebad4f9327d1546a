SELECT thread_id, company_id, customer_id, assigned_agent_id, tenant_id, company_name, company_tier, region,
    channel, priority, label, created_at::DATE AS created_date, resolved_at::DATE AS resolved_date,
    COLUMNS('^is_'), COLUMNS('_mins$'), message_count, COLUMNS('_at$')
FROM stg_threads
LEFT JOIN (SELECT company_id, company_name, region FROM stg_companies) USING (company_id)
