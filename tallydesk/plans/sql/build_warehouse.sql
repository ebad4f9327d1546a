SELECT 'stg_companies' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_companies
UNION ALL SELECT 'stg_customers', 'staging', count(*) FROM stg_customers
UNION ALL SELECT 'stg_tenants', 'staging', count(*) FROM stg_tenants
UNION ALL SELECT 'stg_threads', 'staging', count(*) FROM stg_threads
UNION ALL SELECT 'stg_thread_events', 'staging', count(*) FROM stg_thread_events
UNION ALL SELECT 'stg_sla_breaches', 'staging', count(*) FROM stg_sla_breaches
UNION ALL SELECT 'stg_company_snapshots', 'staging', count(*) FROM stg_company_snapshots
UNION ALL SELECT 'time_spine', 'dwh', count(*) FROM time_spine
UNION ALL SELECT 'fact_threads', 'dwh', count(*) FROM fact_threads
UNION ALL SELECT 'dim_thread', 'dwh', count(*) FROM dim_thread
UNION ALL SELECT 'fact_thread_measures', 'dwh', count(*) FROM fact_thread_measures
UNION ALL SELECT 'fact_agent_daily', 'dwh', count(*) FROM fact_agent_daily
UNION ALL SELECT 'dim_agent_workload', 'dwh', count(*) FROM dim_agent_workload
UNION ALL SELECT 'fact_sla_performance', 'dwh', count(*) FROM fact_sla_performance
UNION ALL SELECT 'dim_customer', 'dwh', count(*) FROM dim_customer
UNION ALL SELECT 'dim_company', 'dwh', count(*) FROM dim_company
UNION ALL SELECT 'fact_company_cohorts', 'dwh', count(*) FROM fact_company_cohorts
UNION ALL SELECT 'fact_mrr_monthly', 'dwh', count(*) FROM fact_mrr_monthly
UNION ALL SELECT 'mart_support_monthly', 'mart', count(*) FROM mart_support_monthly
UNION ALL SELECT 'mart_revenue_monthly', 'mart', count(*) FROM mart_revenue_monthly
UNION ALL SELECT 'mart_sla_monthly', 'mart', count(*) FROM mart_sla_monthly
UNION ALL SELECT 'mart_customer_health', 'mart', count(*) FROM mart_customer_health
