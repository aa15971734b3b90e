"""Streaming jobs that process deliveries incrementally.

Each run reads the files that have arrived since the last run with the same ``output_dir``, ``files_per_batch``
at a time, and returns the current result. Sheets can arrive over a year late and must still be included, so no
watermarks are used: late-arriving rows update the stored tables instead.
"""
