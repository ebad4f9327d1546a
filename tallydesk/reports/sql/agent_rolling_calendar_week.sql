SELECT agent_id, activity_date, count(*) FILTER (is_recent) AS threads_7d,
    round(10 * sum(frt) FILTER (is_recent) / count(frt) FILTER (is_recent)) / 10 AS avg_frt_mins_7d,
    count(*) FILTER (NOT is_recent) AS prior_threads_7d,
    round(10 * sum(frt) FILTER (NOT is_recent) / count(frt) FILTER (NOT is_recent)) / 10 AS prior_avg_frt_mins_7d
FROM (
    SELECT agent_id, activity_date, frt, activity_date - created_date < 7 AS is_recent
    FROM (SELECT DISTINCT assigned_agent_id AS agent_id, created_date AS activity_date FROM thread_speeds)
    JOIN thread_speeds ON assigned_agent_id = agent_id AND activity_date - created_date BETWEEN 0 AND 13
)
GROUP BY ALL
