"""Writers: load-scoped Parquet tables, NDJSON, partitioned exports, message logs."""
