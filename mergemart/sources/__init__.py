"""Data sources and sinks: landing zone input tables and a Parquet table store."""
