"""Surveillance of trades, cash and customers."""
