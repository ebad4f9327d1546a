SELECT thread_id, company_id, t.created_at, company_tier AS thread_tier, v.updated_at AS company_version_at,
    tier AS tier_then, is_active AS is_active_then, mrr_usd AS mrr_usd_then
FROM stg_threads t
LEFT JOIN raw_companies v ON v.id = company_id AND v.updated_at <= t.created_at
QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY v.updated_at DESC, synced_at DESC) = 1
