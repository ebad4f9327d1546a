-- Replays the runs one at a time; held has each company's open version after each run.
WITH RECURSIVE runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run FROM company_extracts GROUP BY extracted_at
), seen AS (
    SELECT DISTINCT * FROM company_extracts JOIN runs USING (extracted_at)
), held AS (
    SELECT id, run, run AS opened_in, updated_at
    FROM seen
    WHERE NOT EXISTS (SELECT 1 FROM seen earlier WHERE earlier.id = seen.id AND earlier.run = seen.run - 1)
    UNION ALL
    SELECT seen.id, seen.run, if(seen.updated_at > held.updated_at, seen.run, opened_in),
        greatest(seen.updated_at, held.updated_at)
    FROM held JOIN seen ON seen.id = held.id AND seen.run = held.run + 1
), versions AS (
    SELECT id, opened_in AS run, max(held.run) + 1 AS closed_in FROM held GROUP BY id, opened_in
)
SELECT v.id AS company_id, v.name AS company_name, v.tier AS company_tier, v.region, v.is_active,
    v.tier IN ('enterprise', 'pro') AS is_paying, v.mrr_usd, v.updated_at,
    sha256(v.id || '|' || v.updated_at::VARCHAR) AS scd_id, v.updated_at AS valid_from,
    coalesce(successor.updated_at, closing.extracted_at) AS valid_to, v.extracted_at AS opened_by_run
FROM versions
JOIN seen v USING (id, run)
LEFT JOIN seen successor ON successor.id = v.id AND successor.run = closed_in
LEFT JOIN runs closing ON closing.run = closed_in
