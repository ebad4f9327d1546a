WITH movements AS (
    SELECT *, coalesce(mrr_usd, 0) AS mrr, (lag(is_active) OVER in_time) IS TRUE AS was_active,
        coalesce(lag(mrr_usd) OVER in_time, 0) AS previous_mrr
    FROM scd2_to_monthly
    WHERE company_tier <> 'free'
    WINDOW in_time AS (PARTITION BY company_id ORDER BY snapshot_month)
)
SELECT snapshot_month, company_tier, count(*) FILTER (is_active) AS active_companies,
    sum(if(is_active, mrr, 0))::DECIMAL(28, 3) AS active_mrr, (12 * active_mrr)::DECIMAL(28, 3) AS active_arr,
    count(*) FILTER (is_active > was_active) AS new_companies,
    sum(if(is_active > was_active, mrr, 0))::DECIMAL(28, 3) AS new_mrr,
    count(*) FILTER (is_active < was_active) AS churned_companies,
    sum(if(is_active < was_active, previous_mrr, 0))::DECIMAL(28, 3) AS churned_mrr,
    (new_mrr - churned_mrr)::DECIMAL(28, 3) AS net_new_mrr
FROM movements
GROUP BY snapshot_month, company_tier
