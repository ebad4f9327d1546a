WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY opened_by_run) AS place FROM company_snapshot
)
SELECT v.company_id, v.opened_by_run,
    CASE WHEN v.place = 1 THEN 'added' WHEN continued.place IS NULL THEN 'returned' ELSE 'changed' END AS change_type,
    v.valid_from AS changed_at, continued.company_tier AS tier_before, v.company_tier AS tier_after,
    continued.is_active AS active_before, v.is_active AS active_after,
    continued.mrr_usd AS mrr_before, v.mrr_usd AS mrr_after
FROM versions v
LEFT JOIN versions continued
    ON continued.company_id = v.company_id AND continued.place = v.place - 1 AND continued.valid_to = v.valid_from
WHERE continued.company_tier IS DISTINCT FROM v.company_tier OR continued.is_active IS DISTINCT FROM v.is_active
    OR continued.mrr_usd IS DISTINCT FROM v.mrr_usd
UNION ALL
SELECT v.company_id, v.opened_by_run, 'deleted', v.valid_to, v.company_tier, NULL, v.is_active, NULL, v.mrr_usd, NULL
FROM versions v
ANTI JOIN versions successor
    ON successor.company_id = v.company_id AND successor.place = v.place + 1 AND successor.valid_from = v.valid_to
WHERE v.valid_to IS NOT NULL
