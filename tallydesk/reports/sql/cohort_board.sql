SELECT cohort_month, company_tier, cohort_size, COLUMNS('_retention_pct$'),
    months_into_cohort AS months_since_acquisition
FROM fact_company_cohorts
QUALIFY period_month = max(period_month) OVER ()
