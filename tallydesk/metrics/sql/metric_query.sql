WITH support AS (
    SELECT (created_month, company_tier) AS slice, count(*) AS thread_volume,
        count(*) FILTER (is_resolved) AS threads_resolved, threads_resolved / thread_volume AS resolution_rate,
        sum(frt)::BIGINT AS total_frt_mins, count(frt) AS first_response_volume,
        total_frt_mins / first_response_volume AS avg_first_response_time,
        sum(ttr)::BIGINT AS total_ttr_mins, count(ttr) FILTER (is_resolved) AS resolutions_recorded,
        total_ttr_mins / nullif(resolutions_recorded, 0) AS avg_resolution_time
    FROM thread_speeds
    GROUP BY slice
), sla AS (
    SELECT (breach_month, company_tier) AS slice, sum(breach_count)::BIGINT AS sla_breach_count,
        sum(round(10 * sla_compliance_pct)) / (10 * count(sla_compliance_pct)) AS sla_compliance_rate
    FROM fact_sla_performance
    GROUP BY slice
), people AS (
    SELECT (metric_month, company_tier) AS slice, sum(at_risk_customers)::BIGINT AS at_risk_customers,
        sum(new_customer_acquisitions)::BIGINT AS new_customer_acquisitions
    FROM metrics_customers
    GROUP BY slice
), revenue AS (
    SELECT (snapshot_month, company_tier) AS slice, COLUMNS('_mrr$'), active_companies AS active_company_count,
        new_companies AS new_logo_count, churned_companies AS logo_churn_count,
        churned_companies / nullif(active_companies, 0) AS logo_churn_rate,
        active_mrr / nullif(active_companies, 0) AS avg_mrr_per_company
    FROM fact_mrr_monthly
)
SELECT slice[1] AS metric_month, slice[2] AS company_tier, any_value(COLUMNS(* EXCLUDE (slice)))
FROM (FROM support UNION ALL BY NAME FROM sla UNION ALL BY NAME FROM people UNION ALL BY NAME FROM revenue)
GROUP BY slice
