"""Structured Streaming jobs that incrementally update stored tables as files arrive.

None of them uses a watermark, because archive rows can arrive months late and must not be dropped.
"""
