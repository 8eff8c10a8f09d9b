"""Data sinks: Parquet directories, warehouse tables and table mutations."""
