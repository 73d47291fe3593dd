-- A summary table beside the ledger. An existing table keeps its rows.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:summary_table) (
    batch_label STRING,
    month_start DATE,
    organization_id STRING,
    event STRING,
    revenue DECIMAL(28, 9),
    event_count BIGINT
)
USING parquet
LOCATION :summary_location
