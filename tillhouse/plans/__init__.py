"""Load plans: end-to-end pipelines that load orders and products into the warehouse."""
