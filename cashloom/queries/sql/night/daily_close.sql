-- with: update_balances, lines_after_resolving, open_balance, add_unbilled, next_request_names
WITH paid AS (
    SELECT customer_id, paid AS card_paid, b.cscurbalance, open_amount, payable,
           (SELECT coalesce(sum(amount), 0) FROM lines_after_resolving l
            WHERE is_posted AND l.customer_id = b.customer_id) AS shop_paid
    FROM update_balances b JOIN open_balance USING (customer_id)
), charges AS (
    SELECT customer_id, debt - card_paid - shop_paid AS charge
    FROM add_unbilled JOIN paid USING (customer_id) JOIN next_request_names USING (pm_id)
    WHERE usable AND charge >= 100
    QUALIFY pm_id = min(pm_id) OVER (PARTITION BY name)
)
SELECT customer_id, card_paid, p.shop_paid::DECIMAL(18, 2) AS shop_paid,
       least(card_paid + p.shop_paid, payable)::DECIMAL(18, 2) AS applied,
       (card_paid + p.shop_paid - applied)::DECIMAL(18, 2) AS advance,
       (p.cscurbalance - p.shop_paid)::DECIMAL(18, 2) AS cscurbalance,
       (p.open_amount - card_paid - p.shop_paid)::DECIMAL(18, 2) AS open_amount,
       (SELECT coalesce(sum(charge), 0) FROM charges c
        WHERE c.customer_id = p.customer_id)::DECIMAL(18, 2) AS requested
FROM paid p
