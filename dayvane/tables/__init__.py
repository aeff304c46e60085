"""Storage layer: Parquet tables with atomic commits."""
