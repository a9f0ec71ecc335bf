"""User-facing jobs and reports, grouped by subject area.

Each is a function of `(spark, data_dir)` that reads a data directory (see `sources.history`) and returns a
DataFrame. Jobs that write tables use a scratch directory unless an output location is given.
"""
