"""Structured Streaming jobs that incrementally update persistent tables.

Each job function takes a streaming DataFrame and a shared folder, and returns a ``StreamJob``.
A job restarted with the same folder resumes from its checkpoint.

Late and duplicate rows can arrive at any time, so jobs that count rows use no watermark and keep
every row ID in state for deduplication. ``build_session`` configures the RocksDB state store for
this, and custom sessions should do the same.
"""
