SELECT date_day, count(thread_id) AS thread_volume, count(*) FILTER (is_resolved) AS threads_resolved
FROM time_spine
LEFT JOIN stg_threads ON created_at::DATE = date_day
GROUP BY ALL
