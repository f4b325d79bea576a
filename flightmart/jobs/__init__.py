"""Batch jobs that fully rebuild tables: ingestion, model build, refresh and export."""
