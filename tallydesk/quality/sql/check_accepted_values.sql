SELECT column_name, bad_value, count(*) AS row_count
FROM stg_threads UNPIVOT (bad_value FOR column_name IN (status, priority, channel, company_tier, label))
JOIN (VALUES
    ('status', ['todo', 'snoozed', 'done']),
    ('priority', ['urgent', 'high', 'normal', 'low']),
    ('channel', ['email', 'slack', 'chat', 'api', 'microsoft_teams']),
    ('company_tier', ['enterprise', 'pro', 'starter', 'free']),
    ('label', ['bug', 'feature_request', 'billing', 'onboarding', 'security', 'general'])
) lists(column_name, accepted) USING (column_name)
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
