SELECT customer_id, customer_name, company_name, company_tier, COLUMNS('first_response_time_mins$'),
    rank() OVER (ORDER BY p90_first_response_time_mins DESC NULLS LAST) AS list_rank
FROM dim_customer
SEMI JOIN stg_threads USING (customer_id)
