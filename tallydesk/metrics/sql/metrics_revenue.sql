SELECT snapshot_month AS metric_month, sum(COLUMNS('^(.*_mrr)$'))::DECIMAL(28, 3) AS '\1',
    sum(active_companies)::BIGINT AS active_company_count, sum(new_companies)::BIGINT AS new_logo_count,
    sum(churned_companies)::BIGINT AS logo_churn_count,
    logo_churn_count / nullif(active_company_count, 0) AS logo_churn_rate,
    sum(active_mrr) / nullif(active_company_count, 0) AS avg_mrr_per_company
FROM fact_mrr_monthly
GROUP BY snapshot_month
