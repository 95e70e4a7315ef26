"""Column expressions: text parsing and spherical geometry."""
