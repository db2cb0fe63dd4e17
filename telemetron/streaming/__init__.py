"""Structured Streaming versions of the readers and document jobs.

Streams keep in state only what must cross micro-batches -- a log's line offsets, its
application context and latest event time, a file's header, an open bulk batch -- and
reuse the batch operators' column expressions for everything else, so a stream's final
output equals the batch result over the same input.
"""
