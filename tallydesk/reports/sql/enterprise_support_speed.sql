SELECT company_id, company_name, avg_frt_mins, p90_frt_mins, avg_ttr_mins, sla_breach_count,
    rank() OVER (ORDER BY p90_frt_mins DESC NULLS LAST) AS list_rank
FROM dim_company
WHERE company_tier = 'enterprise'
