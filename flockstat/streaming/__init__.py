"""Incremental and streaming versions of the jobs.

Export files are read with Structured Streaming as they arrive.  Running
results live in Spark's state store (under the query's checkpoint folder), and
every micro-batch writes its output to its own ``batch_id=N`` partition with
``overwrite``: a batch replayed after a restart rewrites the same partition,
so nothing is lost or counted twice.  Readers take the latest row per key.
"""
