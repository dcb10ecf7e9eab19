"""Read-only reports and audits over the billing tables."""
