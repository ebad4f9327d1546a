WITH periods AS (
    SELECT date_trunc('month', created_at)::DATE AS cohort_month, snapshot_month AS period_month, firm.company_tier,
        date_diff('month', created_at::DATE, snapshot_month) AS months_into_cohort, count(*) AS cohort_size,
        count(*) FILTER (state.is_active) AS active_companies,
        count(*) FILTER (NOT state.is_active) AS churned_companies,
        coalesce(sum(state.mrr_usd), 0)::DECIMAL(28, 3) AS period_mrr_usd,
        coalesce(sum(state.mrr_usd) FILTER (state.is_active), 0)::DECIMAL(28, 3) AS retained_mrr_usd,
        coalesce(sum(state.mrr_usd) FILTER (NOT state.is_active), 0)::DECIMAL(28, 3) AS churned_mrr_usd
    FROM stg_companies firm
    JOIN raw_company_snapshots state USING (company_id)
    WHERE firm.company_tier <> 'free' AND months_into_cohort >= 0
    GROUP BY ALL
)
SELECT *, round(1000 * active_companies / cohort_size) / 10 AS logo_retention_pct,
    round(1000 * churned_companies / cohort_size) / 10 AS logo_churn_pct,
    round(1000000 * retained_mrr_usd / nullif(1000 * period_mrr_usd, 0)) / 10 AS mrr_retention_pct,
    round(1000000 * churned_mrr_usd / nullif(1000 * period_mrr_usd, 0)) / 10 AS mrr_churn_rate_pct
FROM periods
