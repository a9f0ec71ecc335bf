"""Reports on client portfolio holdings, valuation and performance."""
