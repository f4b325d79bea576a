"""Idempotent jobs that update tables incrementally instead of reloading them."""
