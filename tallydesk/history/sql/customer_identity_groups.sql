WITH RECURSIVE uses AS (
    SELECT DISTINCT id,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM raw_customers
), reach AS (
    SELECT id, id AS other FROM uses
    UNION
    SELECT reach.id, far.id FROM reach JOIN uses near ON near.id = reach.other JOIN uses far USING (address)
)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
