SELECT customer_id, full_name AS customer_name, short_name, email, cohort_month,
    firm.company_id, company_name, domain_name, firm.company_tier, is_enterprise, is_paying, mrr_usd, region,
    firm.is_active AS company_is_active, workspace.tenant_id, tenant_name,
    status AS customer_status, person.is_active, is_churned, signals.*,
    CASE
        WHEN is_churned THEN 'churned'
        WHEN escalated_threads > 2 THEN 'at_risk'
        WHEN open_threads > 5 THEN 'needs_attention'
        WHEN last_thread_at < TIMESTAMP '2025-01-27' THEN 'idle'
        WHEN person.is_active THEN 'healthy'
        ELSE 'new'
    END AS health_status,
    person.created_at, person.updated_at
FROM stg_customers person
LEFT JOIN stg_companies firm ON firm.company_id = person.company_id
LEFT JOIN stg_tenants workspace ON workspace.tenant_id = person.tenant_id,
LATERAL (
    SELECT count(*) AS total_threads, count(*) FILTER (NOT is_resolved) AS open_threads,
        count(*) FILTER (is_resolved) AS resolved_threads, count(*) FILTER (is_escalated) AS escalated_threads,
        count(*) FILTER (is_high_priority) AS high_priority_threads,
        round(10 * sum(frt) / count(frt)) / 10 AS avg_first_response_time_mins,
        round(10 * sum(ttr) / count(ttr)) / 10 AS avg_resolution_time_mins,
        round(quantile_cont(frt, 0.9), 1) AS p90_first_response_time_mins,
        round(quantile_cont(ttr, 0.9), 1) AS p90_resolution_time_mins,
        max(t.created_at) AS last_thread_at, min(t.created_at) AS first_thread_at
    FROM thread_speeds t
    WHERE t.customer_id = person.customer_id
) signals
