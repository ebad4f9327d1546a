WITH months AS (
    SELECT company_id, created_month AS metric_month, count(*)::DOUBLE AS threads, avg(is_resolved::INT) AS rate,
        avg(frt) AS response, sum(ttr) / nullif(count(ttr) FILTER (is_resolved), 0) AS per_done, avg(ttr) AS per_timed
    FROM thread_speeds
    GROUP BY ALL
), pairs AS (
    SELECT company_id, metric_month, 'thread_volume' AS metric, threads AS central_value, threads AS panel_value
    FROM months
    UNION ALL SELECT company_id, metric_month, 'resolution_rate', rate, rate FROM months
    UNION ALL SELECT company_id, metric_month, 'avg_first_response_time', response, response FROM months
    UNION ALL SELECT company_id, metric_month, 'avg_resolution_time', per_done, per_timed FROM months
    UNION ALL SELECT company_id, breach_month, 'sla_breach_count', count(*), count(*) FROM stg_sla_breaches GROUP BY ALL
)
SELECT *, CASE
    WHEN central_value IS NULL AND panel_value IS NULL THEN true
    WHEN abs(central_value - panel_value) <= 0.000001 THEN true
    ELSE false
END AS agrees
FROM pairs
