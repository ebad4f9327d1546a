SELECT id AS company_id, name AS company_name, domain_name, tier AS company_tier, region, is_active, mrr_usd,
    tier = 'enterprise' OR tier = 'pro' AS is_paying, tier = 'enterprise' AS is_enterprise, created_at, updated_at
FROM (SELECT unnest(arg_max(v, (updated_at, synced_at))) FROM raw_companies v GROUP BY id)
