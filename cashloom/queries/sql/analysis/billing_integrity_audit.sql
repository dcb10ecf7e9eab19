WITH keys(table_name, column_name, kind, broken) AS (
    SELECT 'ledger', 'customer_id', 'orphan',
           list(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
    FROM ledger
    UNION ALL
    SELECT 'payment_methods', 'customer_id', 'orphan',
           list(customer_id NOT IN (SELECT customer_id FROM customers))
    FROM payment_methods
    UNION ALL
    SELECT 'contacts', 'customer_id', 'orphan',
           list(customer_id NOT IN (SELECT customer_id FROM customers))
    FROM contacts
    UNION ALL
    SELECT 'phone_services', 'customer_id', 'orphan',
           list(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
    FROM phone_services
    UNION ALL
    SELECT 'payment_lines', 'customer_id', 'orphan',
           list(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
    FROM payment_lines
    UNION ALL
    SELECT 'request_lines', 'customer_id', 'orphan',
           list(customer_id NOT IN (SELECT customer_id FROM customers))
    FROM request_lines
    UNION ALL
    SELECT 'customers', 'parent_id', 'orphan',
           list(parent_id NOT IN (SELECT customer_id FROM customers))
    FROM customers
    UNION ALL
    SELECT 'payment_lines', 'file_id', 'orphan',
           list(file_id NOT IN (SELECT file_id FROM payment_files))
    FROM payment_lines
    UNION ALL
    SELECT 'request_lines', 'file_id', 'orphan',
           list(file_id NOT IN (SELECT file_id FROM request_files))
    FROM request_lines
    UNION ALL
    SELECT 'customers', 'custcode', 'repeated', list(nth > 1 AND custcode IS NOT NULL)
    FROM (SELECT custcode, row_number() OVER (PARTITION BY custcode) AS nth FROM customers)
    UNION ALL
    SELECT 'request_files', 'finame', 'repeated', list(nth > 1)
    FROM (SELECT row_number() OVER (PARTITION BY finame) AS nth FROM request_files)
    UNION ALL
    SELECT 'payment_methods', 'seq_id', 'repeated', list(nth > 1 AND seq_id IS NOT NULL)
    FROM (SELECT seq_id, row_number() OVER (PARTITION BY customer_id, seq_id) AS nth
          FROM payment_methods)
    UNION ALL
    SELECT 'contacts', 'ccseq', 'repeated', list(nth > 1 AND ccseq IS NOT NULL)
    FROM (SELECT ccseq, row_number() OVER (PARTITION BY customer_id, ccseq) AS nth FROM contacts)
)
SELECT table_name, column_name, kind,
       coalesce(len(list_filter(broken, lambda flag: flag)), 0) AS violations,
       coalesce(len(broken), 0) AS table_rows
FROM keys
