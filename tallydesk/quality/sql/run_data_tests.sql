WITH tested AS (
    SELECT 'time_spine' AS model, date_day FROM time_spine
    UNION ALL BY NAME SELECT 'dim_customer' AS model, customer_id, company_id, health_status, customer_status,
        company_tier FROM dim_customer
    UNION ALL BY NAME SELECT 'dim_company' AS model, company_id, company_tier FROM dim_company
    UNION ALL BY NAME SELECT 'dim_agent_workload' AS model, agent_id, workload_status FROM dim_agent_workload
    UNION ALL BY NAME SELECT 'fact_thread_measures' AS model, created_date, total_threads FROM fact_thread_measures
    UNION ALL BY NAME SELECT 'fact_sla_performance' AS model, company_id, risk_flag FROM fact_sla_performance
    UNION ALL BY NAME SELECT 'fact_agent_daily' AS model, activity_date, agent_id FROM fact_agent_daily
    UNION ALL BY NAME SELECT 'fact_company_cohorts' AS model, cohort_month, company_tier, cohort_size
        FROM fact_company_cohorts
    UNION ALL BY NAME SELECT 'fact_mrr_monthly' AS model, snapshot_month, company_tier FROM fact_mrr_monthly
    UNION ALL BY NAME SELECT 'mart_support_monthly' AS model, report_month, company_tier FROM mart_support_monthly
    UNION ALL BY NAME SELECT 'mart_revenue_monthly' AS model, report_month, company_tier FROM mart_revenue_monthly
    UNION ALL BY NAME SELECT 'mart_sla_monthly' AS model, report_month, company_tier FROM mart_sla_monthly
    UNION ALL BY NAME SELECT 'mart_customer_health' AS model, company_tier FROM mart_customer_health
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tested)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
), declared AS (
    SELECT model, unnest(columns) AS column_name, tests, accepted FROM (VALUES
        ('time_spine', ['date_day'], ['unique', 'not_null'], NULL),
        ('dim_customer', ['customer_id'], ['unique', 'not_null'], NULL),
        ('dim_company', ['company_id'], ['unique', 'not_null'], NULL),
        ('dim_agent_workload', ['agent_id'], ['unique', 'not_null'], NULL),
        ('mart_customer_health', ['company_tier'], ['unique', 'not_null'], NULL),
        ('dim_customer', ['company_id', 'health_status'], ['not_null'], NULL),
        ('fact_thread_measures', ['created_date', 'total_threads'], ['not_null'], NULL),
        ('fact_sla_performance', ['company_id'], ['not_null'], NULL),
        ('fact_agent_daily', ['activity_date', 'agent_id'], ['not_null'], NULL),
        ('fact_company_cohorts', ['cohort_month', 'company_tier', 'cohort_size'], ['not_null'], NULL),
        ('fact_mrr_monthly', ['snapshot_month', 'company_tier'], ['not_null'], NULL),
        ('mart_support_monthly', ['report_month', 'company_tier'], ['not_null'], NULL),
        ('mart_revenue_monthly', ['report_month', 'company_tier'], ['not_null'], NULL),
        ('mart_sla_monthly', ['report_month', 'company_tier'], ['not_null'], NULL),
        ('dim_customer', ['customer_status'], ['accepted_values'], ['active', 'idle', 'churned']),
        ('dim_customer', ['company_tier'], ['accepted_values'], ['enterprise', 'pro', 'starter', 'free']),
        ('dim_company', ['company_tier'], ['accepted_values'], ['enterprise', 'pro', 'starter', 'free']),
        ('fact_company_cohorts', ['company_tier'], ['accepted_values'], ['enterprise', 'pro', 'starter']),
        ('fact_sla_performance', ['risk_flag'], ['accepted_values'], ['critical', 'warning', 'ok']),
        ('dim_agent_workload', ['workload_status'], ['accepted_values'], ['overloaded', 'busy', 'normal', 'light'])
    ) lists(model, columns, tests, accepted)
)
SELECT model, column_name, test, coalesce(sum(CASE test
    WHEN 'not_null' THEN if(value IS NULL, holders, 0)
    WHEN 'unique' THEN if(value IS NOT NULL AND holders > 1, 1, 0)
    ELSE if(NOT list_contains(accepted, value), 1, 0)
END), 0)::BIGINT AS failures, failures = 0 AS passed
FROM (SELECT *, unnest(tests) AS test FROM declared)
LEFT JOIN (SELECT *, count(*) AS holders FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, test
