"""Tables stored as plain Parquet directories, written so that an interrupted job can be safely rerun.

Each table supports one writer at a time. A read that runs concurrently with a rewrite may need to be retried.
"""
