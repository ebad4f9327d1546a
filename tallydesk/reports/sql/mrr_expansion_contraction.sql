SELECT snapshot_month, company_tier, count(*) FILTER (stayed AND change > 0) AS expanded_companies,
    count(*) FILTER (stayed AND change < 0) AS contracted_companies,
    sum(if(is_active > was_active, change, 0))::DECIMAL(28, 3) AS new_mrr,
    sum(if(stayed, greatest(change, 0), 0))::DECIMAL(28, 3) AS expansion_mrr,
    sum(if(stayed, greatest(-change, 0), 0))::DECIMAL(28, 3) AS contraction_mrr,
    sum(if(is_active < was_active, -change, 0))::DECIMAL(28, 3) AS churned_mrr,
    sum(change)::DECIMAL(28, 3) AS net_mrr_change
FROM (
    SELECT *, is_active AND was_active AS stayed, if(is_active, mrr, 0) - if(was_active, previous_mrr, 0) AS change
    FROM account_movements
)
GROUP BY ALL
