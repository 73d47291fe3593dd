"""Data sources and sinks: schemas, Parquet tables, raw landing records, parameterized SQL and CSV."""
