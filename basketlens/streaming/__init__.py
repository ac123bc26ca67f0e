"""Structured Streaming jobs over the clickstream and payments.

Each job reads its input as a file stream, keeps its running state in the
query's checkpoint and writes results to a table in a way that is exactly
once across restarts: file sinks use Spark's sink log, and ``foreachBatch``
writers replace the output of their batch id, so a replayed batch rewrites
the same files.
"""
