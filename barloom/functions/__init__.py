"""Column expressions for symbols, vendor numbers and market time."""
