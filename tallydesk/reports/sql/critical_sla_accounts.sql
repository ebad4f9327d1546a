SELECT company_id, sla_type, company_tier, breach_count, sla_compliance_pct, worst_breach_mins,
    rank() OVER (ORDER BY breach_count DESC) AS list_rank
FROM fact_sla_performance
WHERE breach_month = DATE '2025-03-01' AND company_tier = 'enterprise' AND breach_count > 1
