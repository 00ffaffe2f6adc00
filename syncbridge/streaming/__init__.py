"""Structured Streaming jobs over the request feeds.

The buffer and mirror tables are the state of these streams and never expire,
so no watermark is used: a late version is judged by the recency rule alone,
however late it arrives. Each micro-batch ``N`` reads the table snapshot
written by micro-batch ``N-1`` and writes snapshot ``N`` (overwriting it if
the micro-batch is replayed after a failure), so a restart neither loses nor
applies a request twice.
"""
