SELECT cohort_month, period_month, company_tier, retained_mrr_usd, starting_mrr_usd,
    round(1000000 * retained_mrr_usd / nullif(1000 * starting_mrr_usd, 0)) / 10 AS net_retention_pct
FROM fact_company_cohorts
LEFT JOIN (
    SELECT cohort_month, company_tier, retained_mrr_usd AS starting_mrr_usd
    FROM fact_company_cohorts
    WHERE period_month = cohort_month
) USING (cohort_month, company_tier)
