SELECT company_tier, count(*) AS threads, round(1000 * count(*) FILTER (is_resolved) / count(*)) / 10 AS resolution_rate
FROM stg_threads
WHERE created_at >= TIMESTAMP '2025-02-26'
GROUP BY ALL
