"""Column expressions: sync-state rules and JSON field handling."""
