SELECT created_date, channel, priority, company_tier,
    count(*) AS total_threads, count(*) FILTER (is_resolved) AS resolved_threads,
    total_threads - resolved_threads AS open_threads, count(*) FILTER (is_escalated) AS escalated_threads,
    count(*) FILTER (is_high_priority) AS high_priority_threads,
    count(frt) AS frt_response_count, sum(frt)::BIGINT AS sum_frt_mins,
    count(ttr) FILTER (is_resolved) AS ttr_resolved_count, sum(ttr) FILTER (is_resolved)::BIGINT AS sum_ttr_mins,
    sum(message_count)::BIGINT AS sum_messages,
    round(quantile_cont(frt, 0.5), 1) AS median_frt_mins, round(quantile_cont(frt, 0.9), 1) AS p90_frt_mins,
    round(quantile_cont(ttr, 0.5), 1) AS median_ttr_mins, round(quantile_cont(ttr, 0.9), 1) AS p90_ttr_mins
FROM thread_speeds
GROUP BY created_date, channel, priority, company_tier
