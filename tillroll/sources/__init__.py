"""Sources and sinks: landed tables, CSV exports, workbooks, Parquet layers."""
