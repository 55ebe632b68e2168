"""Streaming jobs that process warehouse files incrementally instead of rereading whole tables.

Each job checkpoints to `output.site_folder` and resumes from there. None uses a watermark: rows arrive
hundreds of days late, and a single outlier date in the far future would mark all other rows as late.
The `sql` folder holds DuckDB reference queries for the final results; the tests compare the jobs against them.
"""
