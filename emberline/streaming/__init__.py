"""Structured Streaming jobs.

Each job stores its checkpoint and output tables under one ``out_dir``. Restarting it with the same directory
resumes from the checkpoint without losing or duplicating rows.
"""
