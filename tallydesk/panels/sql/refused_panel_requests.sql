SELECT request_id, endpoint, requested_at,
    if(endpoint IN ('thread_metrics', 'sla_performance', 'customer_health'), 'missing_company_id', 'unknown_endpoint')
        AS reason
FROM panel_requests
WHERE company_id IS NULL OR reason = 'unknown_endpoint'
