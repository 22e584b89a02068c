"""Structured Streaming jobs that incrementally update the stored tables as files arrive.

Each job builds a ``DataStreamWriter`` from a stream, and :mod:`shelfrank.streaming.runner` starts it. Spark may
replay a micro-batch after a restart, so every write in this package is idempotent.
"""
