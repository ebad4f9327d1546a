SELECT request_id, breach_month, b.sla_type, count(*) AS breach_count, count(DISTINCT thread_id) AS threads_breached,
    round(10 * sum(breach_by_minutes) / count(breach_by_minutes)) / 10 AS avg_breach_by_mins,
    max(breach_by_minutes) AS worst_breach_mins,
    count(*) FILTER (b.channel = 'slack') AS slack_breaches, count(*) FILTER (b.channel = 'email') AS email_breaches,
    count(*) FILTER (b.priority = 'urgent') AS urgent_breaches, count(*) FILTER (b.priority = 'high') AS high_breaches
FROM panel_requests r
JOIN stg_sla_breaches b USING (company_id)
WHERE endpoint = 'sla_performance' AND (breached_at >= date_from AND b.sla_type = r.sla_type) IS NOT FALSE
GROUP BY ALL
