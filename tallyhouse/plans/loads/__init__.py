"""Per-layer and end-to-end warehouse load jobs."""
