"""Structured Streaming jobs that incrementally process new files in a table's folder.

A job processes all available files, stops and returns its result. When rerun
with the same ``output_dir``, it resumes from its checkpoint and processes new files
without losing or duplicating rows. With a poll interval, it runs indefinitely.
"""
