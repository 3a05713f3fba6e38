"""Structured Streaming jobs over file sources.

Rows can arrive days late and must still be processed, so no watermark could safely evict state.
These jobs therefore keep state in their output tables instead of Spark's state store. Every write
carries its micro-batch's label, so replaying a batch after a restart creates no duplicates.
"""
