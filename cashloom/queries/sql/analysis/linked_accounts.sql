WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT customer_id, 'card' AS kind, bankaccno AS held FROM payment_methods
        WHERE payment_type = -4 AND regexp_full_match(bankaccno, '[0-9]{16}')
        UNION
        SELECT customer_id, 'phone', dn_num FROM phone_services WHERE cs_deactiv_date IS NULL
    ) SEMI JOIN customers USING (customer_id)
), links AS MATERIALIZED (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM holdings a JOIN holdings b USING (kind, held)
), reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    WHERE customer_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reach JOIN links ON here = customer_id
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY customer_id
