SELECT company_id, company_name, customer_id, customer_name, email, health_status, escalated_threads, open_threads,
    last_thread_at, rank() OVER (PARTITION BY company_id ORDER BY escalated_threads DESC) AS list_rank
FROM dim_customer
WHERE company_id IS NOT NULL AND NOT is_churned AND (escalated_threads > 2 OR open_threads > 5)
