"""Tests for landing zones, named file output and the table store."""
