SELECT agent_id, agent_name, open_threads, open_high_priority, workload_status, sla_breaches, avg_ttr_mins,
    rank() OVER (ORDER BY open_threads DESC) AS list_rank
FROM dim_agent_workload
WHERE open_threads > 12
