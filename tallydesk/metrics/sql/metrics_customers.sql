SELECT cohort_month AS metric_month, company_tier, customer_status, count(*) AS new_customer_acquisitions,
    count(*) FILTER (NOT is_churned AND (escalated_threads > 2 OR open_threads > 5)) AS at_risk_customers
FROM dim_customer
GROUP BY ALL
