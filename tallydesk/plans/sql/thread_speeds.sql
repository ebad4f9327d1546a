-- Current threads with short names for their times to first response (frt) and to resolution (ttr).
SELECT *, created_at::DATE AS created_date, first_response_time_mins::BIGINT AS frt, resolution_time_mins::BIGINT AS ttr
FROM stg_threads
