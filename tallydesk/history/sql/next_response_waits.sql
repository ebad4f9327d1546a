WITH dialogue AS (
    SELECT *, event_type = 'message_received' AS asks,
        lag(event_type) OVER (PARTITION BY thread_id ORDER BY occurred_at, id) IS DISTINCT FROM event_type AS is_turn
    FROM first_deliveries
    WHERE event_type = 'message_received' OR (event_type = 'message_sent' AND actor_type = 'user')
), numbered AS (
    SELECT *, count(*) FILTER (asks AND is_turn) OVER (PARTITION BY thread_id ORDER BY occurred_at, id) AS wait_no
    FROM dialogue
)
SELECT thread_id, wait_no, min(occurred_at) AS started_at, count(*) FILTER (asks) AS questions,
    min(occurred_at) FILTER (NOT asks) AS replied_at, date_sub('minute', started_at, replied_at) AS wait_mins
FROM numbered
WHERE wait_no > 0
GROUP BY thread_id, wait_no
