SELECT company_id, (boundary - INTERVAL 1 MONTH)::DATE AS snapshot_month, company_tier, is_active,
    mrr_usd::DECIMAL(18, 3) AS mrr_usd
FROM company_snapshot,
    generate_series(date_trunc('month', valid_from), TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) boundaries(boundary)
WHERE valid_from < boundary AND (valid_to IS NULL OR valid_to >= boundary)
QUALIFY opened_by_run = max(opened_by_run) OVER (PARTITION BY company_id, boundary)
