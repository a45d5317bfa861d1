"""Storage layer: staged intermediate results and Parquet tables with atomic commits."""
