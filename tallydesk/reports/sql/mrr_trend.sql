SELECT snapshot_month, company_tier, COLUMNS('_mrr$'),
    rank() OVER (PARTITION BY snapshot_month ORDER BY active_mrr DESC) AS list_rank
FROM fact_mrr_monthly
