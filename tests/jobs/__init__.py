"""Tests of the store's state after batch and streaming jobs, including interrupted runs."""
