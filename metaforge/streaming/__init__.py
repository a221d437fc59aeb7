"""Structured Streaming variants of the incremental jobs.

Each job reads its input table as a file stream, keeps its progress and state
in a checkpoint below the shared folder, and writes to a table that a restart
neither loses nor double-counts: the file sink is exactly-once by itself, and
merge targets are written as one version per micro-batch, keyed by the batch
id, so a replayed batch rewrites the same version.
"""
