WITH reported AS (
    SELECT thread_id, count(DISTINCT id) AS ids, max(breach_by_minutes) AS reported_by_mins
    FROM raw_sla_breaches
    WHERE sla_type = 'first_response_time'
    GROUP BY ALL
)
SELECT thread_id, breach_by_minutes AS derived_by_mins, coalesce(ids, 0) AS reports, reported_by_mins,
    CASE
        WHEN thread_id NOT IN (SELECT id FROM raw_threads) THEN 'unknown_thread'
        WHEN ids IS NULL THEN 'unreported'
        WHEN breach_id IS NULL THEN 'not_derived'
        WHEN breach_by_minutes = reported_by_mins THEN 'matched'
        ELSE 'differs'
    END AS outcome
FROM derive_sla_breaches
FULL JOIN reported USING (thread_id)
