SELECT * EXCLUDE (high_priority_threads, median_frt_mins, p90_frt_mins, median_ttr_mins, p90_ttr_mins)
FROM fact_thread_measures
