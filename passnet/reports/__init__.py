"""Reports for dashboards and data quality monitoring."""
