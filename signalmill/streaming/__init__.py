"""Structured Streaming jobs.

Each job processes all available input and then stops. When restarted with the same ``out_dir``, it resumes from
its checkpoint without losing or duplicating input.
"""
