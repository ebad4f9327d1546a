SELECT agent_id, agent_name, created_week AS activity_week, round(10 * sum(frt) / count(frt)) / 10 AS avg_frt_mins,
    count(*) AS volume
FROM thread_speeds
JOIN agent_names ON agent_id = assigned_agent_id
WHERE created_date >= DATE '2025-01-31'
GROUP BY ALL
