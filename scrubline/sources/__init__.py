"""I/O for text archives, Parquet tables, partitioned stores and scratch space."""
