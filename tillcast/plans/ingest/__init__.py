"""Ingestion of raw CSV exports."""
