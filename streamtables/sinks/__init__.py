"""Writers: files (JSON lines, delimited text, Parquet tables), topics and search indexes."""
