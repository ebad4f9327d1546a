WITH judged AS (
    SELECT *, thread_id IN (SELECT thread_id FROM raw_sla_breaches) AS breached,
        count(*) OVER (PARTITION BY created_month, company_tier, company_id) AS company_threads
    FROM stg_threads
    WHERE company_tier <> 'free'
)
SELECT created_month AS report_month, company_tier, count(DISTINCT company_id) AS companies,
    count(DISTINCT company_id) FILTER (breached) AS companies_with_breaches,
    count(*) AS total_threads, count(*) FILTER (breached) AS threads_breached,
    100 * (total_threads - threads_breached) / total_threads AS fleet_compliance_pct,
    fsum(if(breached, 0, 100 / company_threads)) / companies AS avg_company_compliance_pct
FROM judged
GROUP BY created_month, company_tier
