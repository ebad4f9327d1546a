SELECT * EXCLUDE (synced_at) FROM raw_sla_breaches
