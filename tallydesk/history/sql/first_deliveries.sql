-- Each event once, as it first arrived.
SELECT unnest(arg_min(e, synced_at)) FROM raw_thread_events e GROUP BY id
