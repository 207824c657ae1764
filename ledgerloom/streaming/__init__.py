"""Structured Streaming jobs: ledger aggregates kept current, and submission intake."""
