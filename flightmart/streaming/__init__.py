"""Streaming jobs that incrementally update tables from carrier reports.

Corrections can arrive weeks late and must not be dropped, so no job uses a watermark, and results
do not depend on how reports are ordered or batched. State is kept in date-partitioned tables
rather than in Spark's state store, where it could never be evicted. Each micro-batch looks up its
keys in those tables and appends only new records.
"""
