"""Structured Streaming jobs that update stored tables as new files arrive.

Backfilled blocks arrive days late and must still be processed, so no job sets a watermark. State
that would otherwise grow unbounded is kept in stored tables, and each micro-batch reads only the
part it affects. Every batch handler is idempotent, so it is safe to replay after a crash.
"""
