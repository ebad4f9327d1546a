SELECT thread_id, company_id, company_name, company_tier, assigned_agent_id, age_hours_open, first_response_time_mins,
    rank() OVER (ORDER BY age_hours_open DESC) AS list_rank
FROM dim_thread
WHERE resolution_bucket = 'open' AND is_high_priority
