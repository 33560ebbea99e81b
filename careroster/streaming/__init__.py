"""Streaming jobs that incrementally update stored tables as rows and files arrive.

Diagnoses can arrive months late and no row may be dropped, so there are no watermarks. State is a
small per-key aggregate in RocksDB, which each task updates from its own partial aggregate. Results
are therefore independent of row order and batching, and hot keys do not cause skew.

A job processes the available data and returns the stored result. When rerun with the same
`output_dir`, it resumes from its checkpoint. With `StreamOptions(poll_every=...)` it runs
continuously instead.
"""
