"""Read-only data quality audits that identify and locate problems in the data."""
