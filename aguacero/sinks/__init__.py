"""Writers: partitioned Parquet zones and versioned serving tables."""
