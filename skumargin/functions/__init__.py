"""Column expressions for cell cleaning and P&L arithmetic (no Python UDFs)."""
