"""Structured Streaming jobs: running totals in the state store, boards published per micro-batch."""
