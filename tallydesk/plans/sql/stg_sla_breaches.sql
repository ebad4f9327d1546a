SELECT * EXCLUDE (synced_at) RENAME (id AS breach_id),
    date_trunc('week', breached_at)::DATE AS breach_week, date_trunc('month', breached_at)::DATE AS breach_month
FROM raw_sla_breaches
