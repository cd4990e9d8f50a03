"""Runnable jobs, one package per domain.

``jobs.py`` contains functions that take a session and a data directory, read the inputs, run
operators and persist outputs. ``stage.py`` contains the domain's workflow stage. The ``.sql``
files are reference queries in the DuckDB dialect; see ``statements``.
"""
