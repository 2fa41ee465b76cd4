"""Sales: revenue, prices, buyers and forecasts."""
