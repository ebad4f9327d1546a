SELECT entity, file_name, count(*) AS line_count, count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape, count(*) FILTER (outcome = 'missing_id') AS missing_id,
    count(*) FILTER (outcome = 'bad_value') AS bad_value, count(*) FILTER (outcome = 'loaded') AS loaded
FROM judged_lines
GROUP BY ALL
