SELECT resolution_bucket, count(*) AS threads, round(1000 * count(*) / (SELECT count(*) FROM stg_threads)) / 10 AS pct
FROM dim_thread
GROUP BY resolution_bucket
