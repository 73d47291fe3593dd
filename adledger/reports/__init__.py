"""Ledger and event reports for finance, sales and ad operations."""
