SELECT created_month AS report_month, label, count(*) AS threads, count(*) FILTER (is_escalated) AS escalated_threads,
    round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY created_month)) / 10 AS share_pct
FROM stg_threads
GROUP BY created_month, label
