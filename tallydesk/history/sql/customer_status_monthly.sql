WITH states AS (
    SELECT first_day::DATE AS report_month, company_tier, status, is_spam
    FROM raw_customers,
        generate_series(date_trunc('month', updated_at), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH) months(first_day)
    QUALIFY row_number() OVER (PARTITION BY id, first_day ORDER BY updated_at DESC, synced_at DESC) = 1
)
SELECT report_month, company_tier, count(*) AS total_customers, count(*) FILTER (status = 'active') AS active_customers,
    count(*) FILTER (status = 'idle') AS idle_customers, count(*) FILTER (status = 'churned') AS churned_customers
FROM states
WHERE is_spam IS FALSE
GROUP BY ALL
