"""Applying weekly batches to stored tables."""
