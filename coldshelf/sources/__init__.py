"""Storage backends: Parquet directories, relational databases and text dumps."""
