"""Data quality checks that validate the ledger's assumptions and report the revenue at risk."""
