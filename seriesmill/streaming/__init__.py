"""Structured Streaming forms of the consumer, the result-file log and the observation tables.

Every function here takes a streaming DataFrame (see :mod:`seriesmill.streaming.sources`),
starts one query with its own checkpoint and returns the ``StreamingQuery``.  State
(seen message ids, running totals, window counts) lives in the checkpoint; the
output tables are written so that replaying a micro-batch after a restart replaces
its rows instead of adding them again.
"""
