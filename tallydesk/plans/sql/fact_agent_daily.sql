WITH days AS (
    SELECT created_date AS activity_date, created_week AS activity_week, created_month AS activity_month,
        agent_id, agent_name, count(*) AS threads_assigned, count(*) FILTER (is_resolved) AS threads_resolved,
        count(*) FILTER (NOT is_resolved) AS threads_open_eod, count(*) FILTER (is_escalated) AS threads_escalated,
        count(*) FILTER (is_high_priority) AS high_priority_threads,
        count(*) FILTER (is_high_priority AND NOT is_resolved) AS high_priority_open_eod,
        count(frt) AS frt_response_count, sum(frt)::BIGINT AS sum_frt_mins,
        count(ttr) FILTER (is_resolved) AS ttr_resolved_count, sum(ttr) FILTER (is_resolved)::BIGINT AS sum_ttr_mins,
        round(quantile_cont(frt, 0.5), 1) AS median_frt_mins, round(quantile_cont(frt, 0.9), 1) AS p90_frt_mins,
        round(quantile_cont(ttr, 0.5), 1) AS median_ttr_mins, round(quantile_cont(ttr, 0.9), 1) AS p90_ttr_mins,
        count(*) FILTER (channel = 'slack') AS slack_threads, count(*) FILTER (channel = 'email') AS email_threads,
        count(*) FILTER (channel = 'chat') AS chat_threads, count(*) FILTER (channel = 'api') AS api_threads
    FROM thread_speeds
    JOIN agent_names ON agent_id = assigned_agent_id
    GROUP BY ALL
), rolled AS (
    SELECT *, (sum(COLUMNS('^(threads_assigned|threads_resolved|.*_count|sum_.*|sla_breaches)$'))
        OVER (PARTITION BY agent_id ORDER BY activity_date ROWS 6 PRECEDING))::BIGINT AS 'rolling_7d_\1'
    FROM days, LATERAL (
        SELECT count(*) AS sla_breaches, count(DISTINCT company_id) AS companies_breached
        FROM raw_sla_breaches
        WHERE assigned_agent_id = agent_id AND breached_at::DATE = activity_date
    )
)
SELECT *, round(10 * rolling_7d_sum_frt_mins / rolling_7d_frt_response_count) / 10 AS rolling_7d_avg_frt_mins,
    round(10 * rolling_7d_sum_ttr_mins / rolling_7d_ttr_resolved_count) / 10 AS rolling_7d_avg_ttr_mins
FROM rolled
