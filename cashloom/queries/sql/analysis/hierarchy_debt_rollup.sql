-- with: account_ancestors, open_balance
SELECT ancestor_id AS customer_id, max(open_amount) FILTER (hops = 0) AS own_debt,
       count(*) AS members, sum(open_amount)::DECIMAL(18, 2) AS total_debt
FROM account_ancestors JOIN open_balance b ON b.customer_id = start_id
GROUP BY ancestor_id
