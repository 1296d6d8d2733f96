"""Storage layer: versioned Parquet tables with atomic commits, the high-water mark and the staging area."""
