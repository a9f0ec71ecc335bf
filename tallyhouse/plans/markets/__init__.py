"""Market data analytics: prices, returns, drawdowns, betas and bond yields."""
