"""Column expressions for parsing and transforming raw export strings."""
