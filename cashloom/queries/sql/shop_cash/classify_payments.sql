-- with: shop_line_outcomes
SELECT file_id, line_num, catype, careasoncode, carem, outcome = 'payment' AS closes_invoices
FROM shop_line_outcomes
JOIN (VALUES ('payment', 1, 17, 'Automatic payment'), ('advance', 3, 19, 'Automatic advance'))
    AS kinds(outcome, catype, careasoncode, carem) USING (outcome)
