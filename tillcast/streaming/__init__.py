"""Structured Streaming jobs that process files as they arrive.

Late entries are always accepted, so there are no watermarks. Every job can be stopped at any point
and restarted on the same workspace without losing or duplicating an entry.
"""
