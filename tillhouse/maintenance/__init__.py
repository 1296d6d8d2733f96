"""Fact table maintenance: batch upserts, versioning, change feeds, partitioning and compaction."""
