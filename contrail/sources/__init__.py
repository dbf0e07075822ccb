"""Sources and sinks: input tables, CSV files, Parquet tables and versioned tables."""
