"""A brokerage data warehouse on Spark that builds a star schema and portfolio analytics from CSV feeds."""

__version__ = "0.1.0"
