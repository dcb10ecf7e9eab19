"""Test each operator against example cases and a brute-force reference implementation."""
