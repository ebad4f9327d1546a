SELECT 'first_response_time:' || thread_id AS breach_id, thread_id, customer_id, company_id, company_tier,
    'first_response_time' AS sla_type, target_minutes, first_response_time_mins AS actual_minutes,
    actual_minutes - target_minutes AS breach_by_minutes, priority, channel, assigned_agent_id, assigned_agent_name,
    created_at AS breached_at
FROM promised_threads
WHERE first_response_time_mins > target_minutes
