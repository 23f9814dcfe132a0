"""Daily market index analytics: returns, volatility, sector rotation and forecasts."""
