SELECT id AS event_id, thread_id, event_type, actor_type, occurred_at, row_number() OVER in_order AS event_no,
    lag(event_type) OVER in_order AS previous_event_type,
    date_sub('second', lag(occurred_at) OVER in_order, occurred_at) AS seconds_since_previous,
    date_sub('second', min(occurred_at) OVER in_order, occurred_at) AS seconds_since_first
FROM first_deliveries
WINDOW in_order AS (PARTITION BY thread_id ORDER BY occurred_at, id)
