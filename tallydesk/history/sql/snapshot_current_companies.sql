SELECT company_id, company_name, company_tier, region, is_active, is_paying, mrr_usd, updated_at,
    sha256(company_id || '|' || updated_at::VARCHAR) AS scd_id, updated_at AS valid_from,
    NULL::TIMESTAMP AS valid_to, TIMESTAMP '2025-03-28' AS opened_by_run
FROM stg_companies
