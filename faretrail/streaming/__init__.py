"""Structured Streaming jobs that update tables incrementally.

Exports can arrive days late and no hit may be dropped, so none of the jobs sets a watermark. Counters,
whose state grows only with the time range covered, are kept in Spark's state store. Sessions, visits and
payments are stored in merge-on-read tables to which each micro-batch appends only its own rows.
"""
