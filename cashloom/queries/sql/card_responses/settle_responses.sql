-- with: reconcile_response, card_payment_queue
SELECT file_id, line_num, r.customer_id, IF(declined, 0, amount) AS amount_paid, err_id,
       coalesce(applied, 0) AS applied, coalesce(advance, 0) AS advance
FROM reconcile_response r LEFT JOIN card_payment_queue USING (file_id, line_num)
