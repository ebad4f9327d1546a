SELECT cohort_month, months_into_cohort, company_tier, COLUMNS('_retention_pct$') FROM fact_company_cohorts
