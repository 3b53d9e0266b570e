"""Batch jobs. Each is a function that takes a SparkSession and a source and returns a DataFrame.

For read-only jobs, `source` is an export or dataset directory, a database given as
`catalog:<name>`, or an open `Tables` instance.

Jobs that modify tables also take `dataset`, the target directory, and never write to `source`.
A new `dataset` is initialised from the tables in `source`; if it is omitted, the job is a dry run.
"""
