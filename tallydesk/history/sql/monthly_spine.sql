SELECT company_id, first_day::DATE AS spine_month, date_diff('month', created_at, first_day) AS months_since_creation,
    EXISTS (
        SELECT 1 FROM raw_company_snapshots s WHERE s.company_id = firm.company_id AND snapshot_month = first_day
    ) AS has_snapshot
FROM stg_companies firm,
    generate_series(date_trunc('month', created_at), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH) months(first_day)
