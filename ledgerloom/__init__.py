"""Ledger analytics on Spark for organisations that keep one bank account and a sub-account per
member: load and migrate ledgers, validate and post transactions in bulk, replay balances in batch
or incrementally, and produce statements, reports and exports."""

__version__ = "0.1.0"
