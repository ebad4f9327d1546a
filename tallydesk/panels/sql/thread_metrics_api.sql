SELECT request_id, created_date AS date, t.channel, t.priority, count(*) AS total_threads,
    count(*) FILTER (is_resolved) AS resolved_threads, count(*) FILTER (NOT is_resolved) AS open_threads,
    count(*) FILTER (is_escalated) AS escalated_threads, round(10 * sum(frt) / count(frt)) / 10 AS avg_frt_mins,
    round(quantile_cont(frt, 0.5), 1) AS median_frt_mins, round(quantile_cont(frt, 0.9), 1) AS p90_frt_mins,
    round(10 * sum(ttr) / count(ttr)) / 10 AS avg_ttr_mins,
    round(1000 * count(*) FILTER (is_resolved) / count(*)) / 10 AS resolution_rate_pct
FROM panel_requests r
JOIN thread_speeds t USING (company_id)
WHERE endpoint = 'thread_metrics'
    AND (created_at >= date_from AND created_at <= date_to AND t.channel = r.channel AND t.priority = r.priority)
        IS NOT FALSE
GROUP BY ALL
