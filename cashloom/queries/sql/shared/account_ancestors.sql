-- Every customer with each account met on the way up from it, itself included, each once.
WITH RECURSIVE walk(start_id, ancestor_id, next_id, paymntresp, seen) AS (
    SELECT customer_id, customer_id, parent_id, paymntresp, [customer_id] FROM customers
    UNION ALL
    SELECT start_id, c.customer_id, c.parent_id, c.paymntresp, list_append(seen, c.customer_id)
    FROM walk JOIN customers c ON c.customer_id = next_id
    WHERE NOT list_contains(seen, next_id)
)
SELECT *, len(seen) - 1 AS hops FROM walk
