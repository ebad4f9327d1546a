SELECT company_id, time_bucket(INTERVAL 15 MINUTE, occurred_at) AS period_start, count(DISTINCT id) AS events,
    count(DISTINCT id) FILTER (event_type = 'message_received') AS messages_received,
    count(DISTINCT id) FILTER (event_type = 'message_sent') AS messages_sent,
    count(DISTINCT id) FILTER (event_type = 'thread_escalated') AS escalations
FROM raw_thread_events
GROUP BY ALL
