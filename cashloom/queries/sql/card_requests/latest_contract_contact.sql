SELECT customer_id, ccseq, cclname, ccfname FROM contacts
WHERE cccontract = 'X' AND ccseq IS NOT NULL
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY ccseq DESC) = 1
