SELECT id AS customer_id, * EXCLUDE (id, created_at, updated_at, synced_at),
    status = 'active' AS is_active, status = 'churned' AS is_churned,
    created_at, updated_at, date_trunc('month', created_at)::DATE AS cohort_month
FROM (SELECT unnest(arg_max(v, (updated_at, synced_at))) FROM raw_customers v GROUP BY id)
WHERE is_spam IS FALSE
