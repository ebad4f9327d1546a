SELECT date_trunc('quarter', breach_month)::DATE AS metric_quarter, company_tier, risk_flag,
    sum(breach_count)::BIGINT AS sla_breach_count, sum(threads_breached)::BIGINT AS threads_breached,
    sum(round(10 * sla_compliance_pct)) / (10 * count(sla_compliance_pct)) AS sla_compliance_rate
FROM fact_sla_performance
GROUP BY ALL
