WITH used(model, column_name, missing_id) AS (
    SELECT 'stg_tenants', 'company_id', company_id FROM stg_tenants
    UNION ALL SELECT 'stg_customers', 'company_id', company_id FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'tenant_id', tenant_id FROM stg_customers
    UNION ALL SELECT 'stg_threads', 'company_id', company_id FROM stg_threads
    UNION ALL SELECT 'stg_threads', 'customer_id', customer_id FROM stg_threads
    UNION ALL SELECT 'stg_threads', 'tenant_id', tenant_id FROM stg_threads
    UNION ALL SELECT 'stg_thread_events', 'thread_id', thread_id FROM stg_thread_events
    UNION ALL SELECT 'stg_sla_breaches', 'thread_id', thread_id FROM stg_sla_breaches
), known(column_name, missing_id) AS (
    SELECT 'company_id', company_id FROM stg_companies
    UNION ALL SELECT 'tenant_id', tenant_id FROM stg_tenants
    UNION ALL SELECT 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'thread_id', thread_id FROM stg_threads
)
SELECT *, count(*) AS row_count FROM used ANTI JOIN known USING (column_name, missing_id) GROUP BY ALL
