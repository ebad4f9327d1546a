-- Every window of every item, looked up at every position of every document. Ids must be unique.
WITH words AS (
    SELECT is_item, id, len(found) AS n_words, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS found FROM lower_case_texts)
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM words, (SELECT DISTINCT least(n_words, 13) AS width FROM words WHERE is_item)
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM phrases doc
    JOIN phrases item USING (phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.width = least(item.n_words, 13)
), counted AS (
    SELECT doc_id, coalesce(any_value(n_words), 0) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents
    LEFT JOIN (SELECT DISTINCT id AS doc_id, n_words FROM words WHERE NOT is_item) USING (doc_id)
    LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
