SELECT created_week AS activity_week, count(*) AS threads_assigned, count(*) FILTER (is_resolved) AS threads_resolved,
    round(1000 * threads_resolved / threads_assigned) / 10 AS resolution_rate
FROM stg_threads
WHERE is_assigned
GROUP BY created_week
