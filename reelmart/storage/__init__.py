"""Storage layer: warehouse tables, upsert tables and shared scratch space."""
