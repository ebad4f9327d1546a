SELECT firm.company_tier, count(DISTINCT company_id) AS companies, count(customer_id) AS total_customers,
    count(*) FILTER (NOT is_churned AND escalated_threads > 2) AS at_risk
FROM stg_companies firm
LEFT JOIN dim_customer USING (company_id)
WHERE firm.is_active
GROUP BY ALL
