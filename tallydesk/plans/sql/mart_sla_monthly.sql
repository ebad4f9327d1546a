SELECT breach_month AS report_month, company_tier, count(DISTINCT company_id) AS companies_with_breaches,
    sum(breach_count)::BIGINT AS total_breach_events, sum(threads_breached)::BIGINT AS threads_breached,
    count(DISTINCT company_id) FILTER (risk_flag = 'critical') AS critical_accounts,
    count(DISTINCT company_id) FILTER (risk_flag = 'warning') AS warning_accounts,
    count(DISTINCT company_id) FILTER (risk_flag = 'ok') AS ok_accounts,
    round(avg(round(10 * sla_compliance_pct))) / 10 AS avg_compliance_pct,
    min(sla_compliance_pct) AS worst_compliance_pct,
    round(avg(round(10 * avg_breach_by_mins))) / 10 AS avg_breach_severity_mins,
    max(worst_breach_mins) AS worst_single_breach_mins
FROM fact_sla_performance
GROUP BY ALL
