SELECT snapshot_month,
    sum(if(is_active = was_active, 0, if(is_active, mrr, -previous_mrr)))::DECIMAL(28, 3) AS total_net_new_mrr
FROM account_movements
GROUP BY ALL
