SELECT f[1] AS id, f[2] AS external_id, f[3] AS customer_id, f[4] AS company_id, f[5] AS tenant_id,
    f[6] AS company_tier, f[7] AS title, f[8] AS status, f[9] AS status_detail, f[10] AS priority, f[11] AS channel,
    f[12] AS label, f[13] AS assigned_agent_id, f[14] AS assigned_agent_name,
    f[15]::INTEGER AS first_response_time_mins, f[16]::INTEGER AS resolution_time_mins, f[17]::INTEGER AS message_count,
    f[18]::BOOLEAN AS is_escalated, f[19]::TIMESTAMP AS created_at, f[20]::TIMESTAMP AS updated_at,
    f[21]::TIMESTAMP AS resolved_at
FROM (SELECT fields AS f FROM judged_lines WHERE entity = 'threads' AND outcome = 'loaded')
