"""Column expressions: time, money, JSON and valuation arithmetic."""
