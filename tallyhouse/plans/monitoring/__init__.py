"""Pipeline monitoring: data quality, lineage, reconciliation and job health."""
