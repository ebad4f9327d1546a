SELECT snapshot_month AS report_month, company_tier, active_companies AS active_logos, new_companies AS new_logos,
    churned_companies AS churned_logos, bop_logos,
    round(1000 * new_companies / nullif(bop_logos, 0)) / 10 AS new_logo_rate_pct,
    round(1000 * churned_companies / nullif(bop_logos, 0)) / 10 AS logo_churn_rate_pct,
    COLUMNS('_[am]rr$'), round(1000 * active_mrr / nullif(1000 * active_companies, 0)) AS avg_mrr_per_company
FROM fact_mrr_monthly
NATURAL JOIN (
    SELECT snapshot_month, company_tier, count(*) FILTER (was_active) AS bop_logos FROM account_movements GROUP BY ALL
)
