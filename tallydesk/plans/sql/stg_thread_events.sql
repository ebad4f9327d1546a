SELECT * EXCLUDE (payload_summary, synced_at) RENAME (id AS event_id) FROM raw_thread_events
