"""Streaming jobs over the web log and the directory's change feed.

Late rows must never be dropped, which rules out watermarks, and without a watermark Spark's state
store would grow without bound. Each job therefore keeps its state in published tables and updates
them in ``foreachBatch``. Batch processing is idempotent: replaying a fully or partially processed
batch produces the same tables as processing it once.
"""
