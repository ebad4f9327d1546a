SELECT thread_id, customer_id, full_name AS customer_name, email AS customer_email,
    company_id, company_name, company_tier, region, tenant_id, channel, priority, label, assigned_agent_id,
    COLUMNS('^is_'), COLUMNS('_mins$'), message_count,
    CASE
        WHEN NOT is_resolved THEN 'open'
        WHEN resolution_time_mins <= 60 THEN 'within_1h'
        WHEN resolution_time_mins <= 480 THEN 'within_8h'
        WHEN resolution_time_mins <= 1440 THEN 'within_24h'
        WHEN resolution_time_mins <= 10080 THEN 'within_7d'
        ELSE 'over_7d'
    END AS resolution_bucket,
    if(is_resolved, NULL, date_sub('hour', date_trunc('hour', created_at), TIMESTAMP '2025-03-28')) AS age_hours_open,
    COLUMNS('_date$'), COLUMNS('_at$')
FROM fact_threads
LEFT JOIN (SELECT customer_id, full_name, email FROM stg_customers) USING (customer_id)
