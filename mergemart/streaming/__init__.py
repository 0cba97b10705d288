"""Structured Streaming jobs that incrementally update stored tables as files land.

Records can arrive weeks late and must not be dropped, so a watermark cannot bound the state store. The
jobs keep their state in partitioned tables instead, and merge each micro-batch into them.
"""
