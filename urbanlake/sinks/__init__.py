"""Writers: date-partitioned Parquet, keyed change logs, object copies."""
