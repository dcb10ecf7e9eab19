"""Helpers for building test inputs and reading results."""
