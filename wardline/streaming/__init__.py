"""Structured Streaming jobs that update the store and its summaries as files arrive.

No job sets a watermark, because weekly data must be processed even if it arrives a year late.
Long-lived state is kept in Parquet tables, where it can be pruned by date, rather than in the
state store.
"""
