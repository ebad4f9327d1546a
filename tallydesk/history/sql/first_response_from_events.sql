SELECT thread_id, company_id, first_reply_at, date_sub('minute', created_at, first_reply_at) AS event_frt_mins,
    first_response_time_mins AS recorded_frt_mins, event_frt_mins - recorded_frt_mins AS difference_mins
FROM stg_threads t, LATERAL (
    SELECT min(occurred_at) AS first_reply_at
    FROM raw_thread_events e
    WHERE e.thread_id = t.thread_id AND event_type = 'message_sent' AND actor_type = 'user'
        AND occurred_at >= created_at
)
