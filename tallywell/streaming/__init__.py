"""Tables updated incrementally from file streams and batch loads.

Each job processes new data, updates its stored tables and exits, so any scheduler can run it.
All updates are idempotent, so a run that fails midway can simply be retried.
"""
