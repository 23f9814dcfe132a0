"""Column expressions shared by the market and marketplace jobs."""
