-- with: audit_customers
SELECT * EXCLUDE (report_type) FROM audit_customers WHERE report_type = 'C'
