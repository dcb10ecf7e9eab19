-- with: card_payment_queue, card_payment_parts, update_invoices, shop_payment_queue
WITH still_open AS (
    SELECT u.customer_id, ohglar, u.ohopnamt_gl AS open_amount,
           sum(u.ohopnamt_gl) OVER (PARTITION BY u.customer_id ORDER BY ohxact) AS i1
    FROM update_invoices u JOIN filter_open_invoices USING (ohxact)
), shop_cash AS (
    SELECT customer_id, sum(amount) AS paid FROM shop_payment_queue GROUP BY ALL
), entries(channel, account, debit, credit) AS (
    SELECT 'card', glacode, money, 0 FROM card_payment_queue
    UNION ALL
    SELECT 'card', cadglar, 0, cadamt_gl FROM card_payment_parts
    UNION ALL
    SELECT 'shop', '2012010', paid, 0 FROM shop_cash
    UNION ALL
    SELECT 'shop', ohglar, 0, least(paid, i1) - least(paid, i1 - open_amount)
    FROM shop_cash JOIN still_open USING (customer_id)
    UNION ALL
    SELECT 'shop', '9999994', 0, greatest(paid - coalesce(max(i1), 0), 0)
    FROM shop_cash LEFT JOIN still_open USING (customer_id)
    GROUP BY customer_id, paid
)
SELECT channel, coalesce(account, 'unknown') AS account,
       sum(e.debit)::DECIMAL(18, 2) AS debit, sum(e.credit)::DECIMAL(18, 2) AS credit
FROM entries e
GROUP BY ALL
HAVING sum(e.debit) <> 0 OR sum(e.credit) <> 0
