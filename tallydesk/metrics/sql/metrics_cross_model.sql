SELECT metric_month, company_tier, thread_volume, resolution_rate, sla_breach_count, new_customer_acquisitions,
    active_mrr, logo_churn_rate
FROM metric_query
