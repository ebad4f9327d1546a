SELECT date_trunc('quarter', created_date)::DATE AS metric_quarter,
    concat_ws(
        ',', if(grouping(channel) = 0, 'channel', NULL), if(grouping(priority) = 0, 'priority', NULL),
        if(grouping(company_tier) = 0, 'company_tier', NULL), if(grouping(region) = 0, 'region', NULL),
        if(grouping(label) = 0, 'label', NULL)
    ) AS grouped_by,
    channel, priority, company_tier, region, label, count(*) AS thread_volume,
    count(*) FILTER (is_resolved) / count(*) AS resolution_rate,
    sum(first_response_time_mins) / count(first_response_time_mins) AS avg_first_response_time,
    sum(resolution_time_mins) / nullif(count(resolution_time_mins) FILTER (is_resolved), 0) AS avg_resolution_time
FROM fact_threads
GROUP BY metric_quarter, CUBE (channel, priority, company_tier, region, label)
