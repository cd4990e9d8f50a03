"""Profiling and cleaning the sales history."""
