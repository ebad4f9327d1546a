SELECT request_id, cohort_month, company_tier, count(*) AS total_customers,
    count(*) FILTER (is_active) AS active_customers, count(*) FILTER (is_churned) AS churned_customers,
    count(*) FILTER (status = 'idle') AS idle_customers,
    round(1000 * active_customers / total_customers) / 10 AS retention_pct,
    round(1000 * churned_customers / total_customers) / 10 AS churn_pct,
    date_diff('month', cohort_month, requested_at::DATE) AS months_since_acquisition
FROM panel_requests
JOIN stg_customers USING (company_id)
WHERE endpoint = 'customer_health'
GROUP BY request_id, requested_at, cohort_month, company_tier
