SELECT cohort_month, company_tier, early.logo_retention_pct AS m1_retention, late.logo_retention_pct AS m3_retention,
    rank() OVER (ORDER BY early.logo_retention_pct) AS list_rank
FROM (SELECT * FROM fact_company_cohorts WHERE months_into_cohort = 1) early
LEFT JOIN (SELECT * FROM fact_company_cohorts WHERE months_into_cohort = 3) late USING (cohort_month, company_tier)
