-- with: account_ancestors
SELECT start_id AS customer_id,
       arg_min(ancestor_id, a.hops) FILTER (paymntresp = 'X') AS responsible_id,
       (min(a.hops) FILTER (paymntresp = 'X'))::INT AS hops,
       CASE WHEN responsible_id IS NOT NULL THEN 'found'
            WHEN bool_or(next_id IS NULL) THEN 'top'
            WHEN bool_or(list_contains(seen, next_id)) THEN 'ring'
            ELSE 'dangling' END AS outcome
FROM account_ancestors a
GROUP BY start_id
