"""I/O for point files, Parquet tables, centers, saved models and shared directories."""
