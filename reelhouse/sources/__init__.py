"""Sources and sinks: input tables, CSV exports and versioned Parquet storage."""
