SELECT thread_id, company_id, company_tier, assigned_agent_id, created_at + to_minutes(target_minutes) AS deadline,
    first_reply_at
FROM promised_threads
JOIN first_response_from_events USING (thread_id, company_id)
WHERE deadline < TIMESTAMP '2025-03-28' AND (first_reply_at <= deadline) IS NOT TRUE
