"""Sources and sinks: parquet tables, CSV export text, the key-value store log."""
