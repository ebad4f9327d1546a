SELECT firm.company_tier, count(*) AS active_customers
FROM stg_customers
LEFT JOIN stg_companies firm USING (company_id)
WHERE status = 'active'
GROUP BY ALL
