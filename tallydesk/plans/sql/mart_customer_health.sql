SELECT company_tier, count(*) AS total_customers, count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (is_churned) AS churned_customers,
    count(*) FILTER (health_status = 'healthy') AS healthy, count(*) FILTER (health_status = 'idle') AS idle,
    count(*) FILTER (health_status = 'needs_attention') AS needs_attention,
    count(*) FILTER (health_status = 'at_risk') AS at_risk, count(*) FILTER (health_status = 'new') AS new_customers,
    count(*) FILTER (health_status = 'churned') AS health_churned, at_risk + needs_attention AS intervention_queue,
    round(1000 * churned_customers / total_customers) / 10 AS churn_pct,
    round(1000 * intervention_queue / nullif(active_customers, 0)) / 10 AS at_risk_pct_of_active,
    round(1000 * healthy / nullif(active_customers, 0)) / 10 AS healthy_pct_of_active
FROM dim_customer
GROUP BY company_tier
