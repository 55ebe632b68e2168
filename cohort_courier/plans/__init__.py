"""Batch jobs. Each job is a function that takes (spark, source, settings) and returns a report.

`source` is the location of the warehouse tables, a Dataset, or None to use the location in the settings.
The `sql` folder holds DuckDB reference queries for the reports; the tests compare the jobs against them.
"""
