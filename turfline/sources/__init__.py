"""Sources and sinks: Parquet table folders, CSV files, catalog tables and layers."""
