"""Type 2 slowly changing dimensions: one row per version, valid from ``effective_date`` until ``expiry_date``."""
