-- Every export line with its fields and outcome. A layout has one letter per field:
-- s text, i integer, n decimal, b boolean, d date, t timestamp.
WITH split AS (
    SELECT export_lines.*, layout, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
        [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS fields
    FROM export_lines
    LEFT JOIN (VALUES
        ('companies', 'sssssbitt'), ('tenants', 'ssssstt'), ('customers', 'sssssssbstt'),
        ('threads', 'ssssssssssssssiiibttt'), ('thread_events', 'sssssssst'),
        ('sla_breaches', 'ssssssiiisssst'), ('company_snapshots', 'sdsbn')
    ) layouts(entity, layout) USING (entity)
), misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS field, unnest(string_split(layout, '')) AS kind FROM split)
    WHERE field IS NOT NULL AND CASE kind
        WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'n' THEN regexp_full_match(field, '-?[0-9]{1,15}(\.[0-9]+)?')
            AND NOT regexp_matches(field, '^-?9{15}\.999[5-9]')
        WHEN 'b' THEN field IN ('True', 'False')
        WHEN 'd' THEN field >= '0001' AND field = strftime(try_strptime(field, '%Y-%m-%d'), '%Y-%m-%d')
        WHEN 't' THEN field >= '0001'
            AND field = strftime(try_strptime(field, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
        ELSE true
    END IS NOT TRUE
)
SELECT entity, file_name, fields, CASE
    WHEN line_no = 1 OR line = '' THEN 'skipped'
    WHEN array_to_string(pieces, ',') <> line OR len(pieces) IS DISTINCT FROM length(layout) THEN 'bad_shape'
    WHEN fields[1] IS NULL THEN 'missing_id'
    WHEN line_id IN (SELECT line_id FROM misfits) THEN 'bad_value'
    ELSE 'loaded'
END AS outcome
FROM split
