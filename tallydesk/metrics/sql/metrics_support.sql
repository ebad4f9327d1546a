SELECT created_week AS metric_week, channel, region, count(*) AS thread_volume,
    count(*) FILTER (is_resolved) AS threads_resolved, threads_resolved / thread_volume AS resolution_rate,
    sum(frt)::BIGINT AS total_frt_mins, count(frt) AS first_response_volume,
    total_frt_mins / first_response_volume AS avg_first_response_time,
    sum(ttr)::BIGINT AS total_ttr_mins, count(ttr) FILTER (is_resolved) AS resolutions_recorded,
    total_ttr_mins / nullif(resolutions_recorded, 0) AS avg_resolution_time
FROM thread_speeds t
LEFT JOIN stg_companies USING (company_id)
WHERE t.company_tier IN ('enterprise', 'pro')
GROUP BY created_week, channel, region
