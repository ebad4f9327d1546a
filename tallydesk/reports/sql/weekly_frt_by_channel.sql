SELECT created_week, channel, count(*) AS threads, quantile_cont(frt, 0.5) AS median_frt_mins
FROM thread_speeds
WHERE created_date >= DATE '2025-01-03'
GROUP BY ALL
