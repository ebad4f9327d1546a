-- Every line beside every earlier equal one; consecutive pairs form a repeated run. Ids must be unique.
WITH lines AS (
    SELECT doc_id, unnest(found) AS line, generate_subscripts(found, 1) - 1 AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS found FROM documents)
), pairs AS (
    SELECT later.*, earlier.doc_id AS origin, later.place - earlier.place AS shift
    FROM lines later
    JOIN lines earlier ON earlier.line = later.line AND (earlier.doc_id, earlier.place) < (later.doc_id, later.place)
), removed AS (
    SELECT DISTINCT doc_id, place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, origin, shift ORDER BY place) AS run FROM pairs)
    QUALIFY sum(length(line) + 1) OVER (PARTITION BY doc_id, origin, shift, run) >= 50
), runs AS (
    SELECT doc_id, min(place) AS start, max(place) + 1 AS stop
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, if(documents.text IS NULL, NULL, coalesce(rest, '')) AS text,
    coalesce(len(string_split(documents.text, chr(10))), 0) AS n_lines,
    coalesce(sum(stop - start), 0)::BIGINT AS n_removed,
    coalesce(string_agg(start || ':' || stop, ',' ORDER BY start), '') AS removed_runs
FROM documents
LEFT JOIN kept USING (doc_id)
LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, documents.text, rest
