"""Batch jobs. Each reads a store, applies the operators and commits its changes atomically."""
