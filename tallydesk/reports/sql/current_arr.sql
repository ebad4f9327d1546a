SELECT company_tier, (12 * sum(if(is_active, mrr, 0)))::DECIMAL(28, 3) AS arr_usd,
    count(*) FILTER (is_active) AS active_companies
FROM (SELECT * FROM account_movements QUALIFY snapshot_month = max(snapshot_month) OVER ())
GROUP BY ALL
