"""Sources and sinks: Parquet tables, the document store and the page fetcher."""
