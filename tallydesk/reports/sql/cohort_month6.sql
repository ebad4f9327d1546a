SELECT cohort_month, company_tier, retained_mrr_usd, churned_mrr_usd, mrr_retention_pct,
    rank() OVER (ORDER BY mrr_retention_pct NULLS LAST) AS list_rank
FROM fact_company_cohorts
WHERE period_month = cohort_month + INTERVAL 6 MONTH
