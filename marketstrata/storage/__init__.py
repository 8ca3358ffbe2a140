"""Storage layer: Parquet directories on shared storage and their registration in the Spark catalog."""
