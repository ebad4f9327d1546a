SELECT * EXCLUDE (is_spam, created_at, updated_at)
    REPLACE (is_active::INTEGER AS is_active, is_churned::INTEGER AS is_churned), created_at, updated_at
FROM stg_customers
