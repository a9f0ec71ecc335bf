"""Readers and writers for the landing area, delivery history and the warehouse's Parquet tables."""
