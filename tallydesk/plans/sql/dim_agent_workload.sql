WITH handled AS (
    SELECT assigned_agent_id AS agent_id, count(*) AS total_threads, count(*) FILTER (NOT is_resolved) AS open_threads,
        count(*) FILTER (is_resolved) AS resolved_threads, count(*) FILTER (is_escalated) AS escalated_threads,
        count(*) FILTER (is_high_priority AND NOT is_resolved) AS open_high_priority,
        round(10 * sum(frt) / count(frt)) / 10 AS avg_frt_mins,
        round(10 * sum(ttr) FILTER (is_resolved) / count(ttr) FILTER (is_resolved)) / 10 AS avg_ttr_mins,
        count(*) FILTER (channel = 'slack') AS slack_threads, count(*) FILTER (channel = 'email') AS email_threads,
        count(*) FILTER (channel = 'chat') AS chat_threads, count(*) FILTER (channel = 'api') AS api_threads
    FROM thread_speeds
    GROUP BY ALL
), last_day AS (
    SELECT agent_id, (sum(sla_breaches) OVER agent)::BIGINT AS sla_breaches,
        (sum(companies_breached) OVER agent)::BIGINT AS companies_breached_on_sla,
        rolling_7d_threads_assigned AS last_7d_threads, rolling_7d_avg_frt_mins AS last_7d_avg_frt_mins, activity_date
    FROM fact_agent_daily
    WINDOW agent AS (PARTITION BY agent_id)
    QUALIFY activity_date = max(activity_date) OVER agent
)
SELECT * EXCLUDE (activity_date),
    CASE
        WHEN open_threads > 20 THEN 'overloaded'
        WHEN open_threads > 12 THEN 'busy'
        WHEN open_threads > 5 THEN 'normal'
        ELSE 'light'
    END AS workload_status,
    activity_date AS last_active_date
FROM agent_names JOIN handled USING (agent_id) JOIN last_day USING (agent_id)
