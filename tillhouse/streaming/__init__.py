"""Structured Streaming versions of the batch loads.

Most of these jobs need state for every order they have seen, however old. That state is kept in
Parquet tables rather than in the state store: it can be pruned and queried, and each micro-batch is
pre-aggregated and joined by the same skew-resistant operators as the batch jobs.
"""
