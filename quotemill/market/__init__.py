"""Market analytics on stored historical data."""
