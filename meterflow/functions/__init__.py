"""Column expressions for strings, numbers, timestamps, units, CSV parsing and coordinates."""
