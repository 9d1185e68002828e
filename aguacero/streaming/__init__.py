"""Structured Streaming versions of the incremental jobs.

Both read raw responses with a declared schema from a file source, keep
their progress in a checkpoint under the job's work folder and write with
``foreachBatch``.  Every batch write is keyed by the batch id, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""
