WITH versions AS (
    SELECT id, updated_at, first(assigned_agent_id ORDER BY synced_at DESC) AS agent_id FROM raw_threads GROUP BY ALL
), handovers AS (
    SELECT *
    FROM versions
    WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER in_order = 1 OR agent_id IS DISTINCT FROM lag(agent_id) OVER in_order
)
SELECT id AS thread_id, row_number() OVER in_order AS assignment_no, agent_id, updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to
FROM handovers
WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)
