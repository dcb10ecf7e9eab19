"""Column expressions for money, dates and legacy text."""
