"""Column expressions for money, dates and distances."""
