"""Incremental updates to stored tables from weekly batches of new and corrected sales."""
