WITH months AS (
    SELECT breach_month, company_id, company_tier, sla_type, count(*) AS breach_count,
        count(DISTINCT thread_id) AS threads_breached,
        round(10 * sum(breach_by_minutes) / count(breach_by_minutes)) / 10 AS avg_breach_by_mins,
        max(breach_by_minutes) AS worst_breach_mins, count(DISTINCT assigned_agent_id) AS agents_involved
    FROM stg_sla_breaches
    GROUP BY ALL
)
SELECT *, round(1000 * (total_threads - threads_breached) / total_threads) / 10 AS sla_compliance_pct,
    CASE company_tier
        WHEN 'enterprise' THEN if(breach_count = 1, 'warning', 'critical')
        WHEN 'pro' THEN if(breach_count > 3, 'warning', 'ok')
        ELSE 'ok'
    END AS risk_flag
FROM months, LATERAL (
    SELECT nullif(count(*), 0) AS total_threads
    FROM stg_threads t
    WHERE t.company_id = months.company_id AND created_month = breach_month AND t.company_tier <> 'free'
)
