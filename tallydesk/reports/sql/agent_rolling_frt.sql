SELECT agent_id, agent_name, activity_date, rolling_7d_avg_frt_mins,
    rank() OVER (ORDER BY rolling_7d_avg_frt_mins DESC NULLS LAST) AS list_rank
FROM fact_agent_daily
WHERE activity_date = DATE '2025-03-27'
