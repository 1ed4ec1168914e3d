"""Structured Streaming jobs over the status log.

The status source is read with a file stream, so new extract files landing in
the source folder are picked up incrementally.  Progress lives in checkpoint
folders: a restart resumes where the last committed micro-batch ended.
"""
