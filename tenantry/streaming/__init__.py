"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

No job sets a watermark, because bookings can arrive months late and must not be dropped.
"""
