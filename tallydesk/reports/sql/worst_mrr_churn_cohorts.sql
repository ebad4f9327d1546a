SELECT cohort_month, company_tier, mrr_churn_rate_pct, churned_mrr_usd, coalesce(at_risk_mrr_usd, 0) AS at_risk_mrr_usd,
    rank() OVER (ORDER BY mrr_churn_rate_pct DESC NULLS LAST) AS list_rank
FROM fact_company_cohorts
LEFT JOIN cohort_at_risk_revenue USING (cohort_month, company_tier)
WHERE months_into_cohort >= 3 AND period_month = (SELECT max(period_month) FROM fact_company_cohorts)
