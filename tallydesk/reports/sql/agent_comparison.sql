SELECT agent_id, agent_name, total_threads, resolved_threads, avg_frt_mins, avg_ttr_mins, sla_breaches,
    rank() OVER (ORDER BY avg_frt_mins NULLS LAST) AS list_rank
FROM dim_agent_workload
