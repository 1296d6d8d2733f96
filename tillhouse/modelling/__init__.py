"""The star schema: dimensions with surrogate keys, the sales fact table and the joins between them."""
