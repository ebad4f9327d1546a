SELECT company_tier, sum(at_risk_companies)::BIGINT AS accounts_at_risk, sum(at_risk_mrr_usd)::BIGINT AS mrr_at_risk
FROM cohort_at_risk_revenue
GROUP BY ALL
