"""Lazy transformations that define the catalogue's business logic once for all jobs."""
