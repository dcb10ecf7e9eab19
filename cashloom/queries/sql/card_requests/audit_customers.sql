-- with: latest_payment_method
SELECT IF(c.prgcode = k.prgcode, 'G', 'C') AS report_type, k.prgcode AS audited_prgcode,
       customer_id, custcode, nullif(left(concat(cclname, ccfname), 60), '') AS customer_name,
       label AS prgname, bankaccno AS cardnum
FROM customers c
JOIN billing_codes ON kind = 'price_group' AND code = c.prgcode
JOIN latest_payment_method USING (customer_id)
JOIN contacts USING (customer_id)
JOIN card_config k ON (c.prgcode = k.prgcode) <> (left(bankaccno, 6) = card_prefix)
WHERE ccseq = (SELECT max(x.ccseq) FROM contacts x
               WHERE x.customer_id = c.customer_id AND x.cccontract = 'X')
