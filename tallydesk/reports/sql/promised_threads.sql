-- Current threads whose tier is promised a first response, with that target.
SELECT *
FROM stg_threads
JOIN (VALUES ('enterprise', 60), ('pro', 240), ('starter', 1440)) promises(company_tier, target_minutes)
    USING (company_tier)
