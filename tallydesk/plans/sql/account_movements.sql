-- Each billed company-month beside the latest earlier one.
WITH billed AS (
    SELECT *, coalesce(mrr_usd, 0)::DECIMAL(28, 3) AS mrr FROM raw_company_snapshots WHERE company_tier <> 'free'
)
SELECT this.*, earlier.is_active IS TRUE AS was_active, earlier.mrr AS previous_mrr
FROM billed this
ASOF LEFT JOIN billed earlier ON this.company_id = earlier.company_id AND this.snapshot_month > earlier.snapshot_month
