"""Reports on the star schema."""
