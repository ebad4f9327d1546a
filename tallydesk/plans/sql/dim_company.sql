SELECT company_id, company_name, domain_name, company_tier, region, is_active, is_enterprise, is_paying, mrr_usd,
    created_at, updated_at, people.*,
    (SELECT count(*) FROM stg_tenants w WHERE w.company_id = firm.company_id) AS tenant_count, support.*,
    (SELECT count(*) FROM raw_sla_breaches b WHERE b.company_id = firm.company_id) AS sla_breach_count
FROM stg_companies firm, LATERAL (
    SELECT count(*) AS total_customers, count(*) FILTER (p.is_active) AS active_customers,
        count(*) FILTER (is_churned) AS churned_customers,
        round(1000 * churned_customers / nullif(total_customers, 0)) / 10 AS customer_churn_rate_pct,
        count(*) FILTER (health_status = 'healthy') AS healthy_customers,
        count(*) FILTER (health_status = 'new') AS new_customers,
        count(*) FILTER (health_status = 'idle') AS idle_customers,
        count(*) FILTER (health_status = 'needs_attention') AS needs_attention_customers,
        count(*) FILTER (health_status = 'at_risk') AS at_risk_customers,
        round(1000 * (needs_attention_customers + at_risk_customers) / nullif(total_customers, 0)) / 10
            AS pct_customers_needing_attention,
        round(avg(round(10 * avg_first_response_time_mins))) / 10 AS avg_frt_mins,
        round(avg(round(10 * p90_first_response_time_mins))) / 10 AS p90_frt_mins,
        round(avg(round(10 * avg_resolution_time_mins))) / 10 AS avg_ttr_mins,
        round(avg(round(10 * p90_resolution_time_mins))) / 10 AS p90_ttr_mins
    FROM dim_customer p
    WHERE p.company_id = firm.company_id
) people, LATERAL (
    SELECT count(*) AS total_threads, count(*) FILTER (NOT is_resolved) AS open_threads,
        count(*) FILTER (is_high_priority) AS high_priority_threads
    FROM stg_threads t
    WHERE t.company_id = firm.company_id
) support
