SELECT customer_id, company_id, company_tier, status AS customer_status, cohort_month,
    sha256(lower(trim(email, ' '))) AS email_token
FROM stg_customers
