"""Reports on the current facts: growth, shares, gaps, seasonality and area aggregates."""
