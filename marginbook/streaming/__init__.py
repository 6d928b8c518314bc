"""Structured Streaming jobs that update tables incrementally as raw input arrives.

Business days are never closed and a duplicate may arrive weeks after the original, so a watermark
would drop rows. Streams that deduplicate postings therefore keep all ids in Spark's on-disk state
store, where each batch looks up only its own keys. The other streams recompute their output from
the date partitions that a batch affects. In both cases, replaying a batch is idempotent.

Each ``start_*`` function returns a ``StreamingQuery``. Its ``pace`` argument sets the trigger:
either process the available data and stop, or keep running.
"""
