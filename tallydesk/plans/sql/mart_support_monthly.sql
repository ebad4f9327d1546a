SELECT created_month AS report_month, company_id, company_name, t.company_tier, region, count(*) AS thread_volume,
    count(*) FILTER (is_resolved) AS threads_resolved, count(*) FILTER (NOT is_resolved) AS threads_open_eod,
    count(*) FILTER (is_escalated) AS escalations, count(*) FILTER (is_high_priority) AS high_priority_threads,
    round(1000 * count(*) FILTER (is_resolved) / count(*)) / 10 AS resolution_rate_pct,
    count(frt) AS frt_threads_with_response, round(10 * sum(frt) / count(frt)) / 10 AS avg_frt_mins,
    count(ttr) FILTER (is_resolved) AS ttr_threads_resolved,
    round(10 * sum(ttr) FILTER (is_resolved) / count(ttr) FILTER (is_resolved)) / 10 AS avg_ttr_mins,
    round(10 * sum(message_count) / count(*)) / 10 AS avg_messages_per_thread
FROM thread_speeds t
LEFT JOIN stg_companies USING (company_id)
GROUP BY ALL
