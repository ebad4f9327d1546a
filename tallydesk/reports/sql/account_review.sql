WITH own AS (
    SELECT company_id, created_month AS report_month, count(*) AS threads, 100 * avg(is_resolved::INT) AS rate,
        avg(frt) AS response, avg(ttr) FILTER (is_resolved) AS resolution
    FROM thread_speeds
    GROUP BY ALL
), tier AS (
    SELECT company_tier, created_month AS report_month, 100 * avg(is_resolved::INT) AS rate,
        avg(frt) AS response, avg(ttr) FILTER (is_resolved) AS resolution
    FROM thread_speeds
    GROUP BY ALL
), service AS (
    SELECT company_id, breach_month AS report_month, sum(breach_count)::BIGINT AS breaches,
        min(sla_compliance_pct) AS worst_compliance_pct,
        arg_min(risk_flag, CASE risk_flag WHEN 'critical' THEN 1 WHEN 'warning' THEN 2 ELSE 3 END) AS risk_flag
    FROM fact_sla_performance
    GROUP BY ALL
)
SELECT company_id, report_month, company_name, company_tier, coalesce(threads, 0) AS thread_volume,
    own.rate AS resolution_rate_pct, own.response AS avg_frt_mins, own.resolution AS avg_ttr_mins,
    tier.rate AS tier_resolution_rate_pct, tier.response AS tier_avg_frt_mins, tier.resolution AS tier_avg_ttr_mins,
    coalesce(breaches, 0) AS breach_count, worst_compliance_pct, risk_flag
FROM own
FULL JOIN service USING (company_id, report_month)
JOIN stg_companies USING (company_id)
LEFT JOIN tier USING (company_tier, report_month)
