"""Publish the star schema to another warehouse, as bulk load files or through a Spark catalog."""
