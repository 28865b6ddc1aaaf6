"""Writers: partitioned Parquet, catalog tables, write modes and schema evolution."""
