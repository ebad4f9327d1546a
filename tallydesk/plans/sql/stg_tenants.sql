SELECT * EXCLUDE (synced_at) RENAME (id AS tenant_id, name AS tenant_name, tier AS company_tier)
FROM (SELECT unnest(arg_max(v, (updated_at, synced_at))) FROM raw_tenants v GROUP BY id)
