"""Billing rules as DataFrame transformations. These operators never modify stored tables."""
