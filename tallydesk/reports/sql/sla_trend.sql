SELECT company_id, breach_month, company_tier, sla_type, sla_compliance_pct, breach_count, risk_flag, (
    SELECT count(DISTINCT later.breach_month)
    FROM stg_sla_breaches later
    WHERE later.company_id = this.company_id AND later.breach_month >= this.breach_month
) AS month_rank
FROM fact_sla_performance this
