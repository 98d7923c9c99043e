"""Structured Streaming jobs that incrementally update tables from incoming feeds.

Schools restate terms months later, so the jobs use no watermarks and never drop late-arriving rows.
"""
